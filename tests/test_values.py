"""Counts of values, on statements made up for the tests."""

from __future__ import annotations

from ledgerlens.operators.values import value_counts


def test_equal_values_are_added_up_over_batches_and_tables(spark):
    schema = "P_2 double, D_63 string"
    first = spark.createDataFrame([(0.0, "CO"), (-0.0, "CO"), (None, None), (1.5, "CR")], schema).repartition(3)
    second = spark.createDataFrame([(1.5, "CO"), (2.5, None)], schema)
    found = {(r[0], r[1], r[2]): (r[3], r[4]) for r in value_counts({"a": first, "b": second}, ["P_2", "D_63"]).collect()}
    assert found == {
        ("P_2", 0.0, None): (2, 0), ("P_2", None, None): (1, 0), ("P_2", 1.5, None): (1, 1), ("P_2", 2.5, None): (0, 1),
        ("D_63", None, "CO"): (2, 1), ("D_63", None, "CR"): (1, 0), ("D_63", None, None): (1, 1),
    }


def test_values_are_not_gathered_before_they_are_dealt_out(spark, capsys):
    value_counts({"rows": spark.createDataFrame([(1.0,)], "P_2 double")}, ["P_2"]).explain()
    plan = capsys.readouterr().out
    assert plan.index("HashAggregate") < plan.index("Exchange") and "HashAggregate" not in plan[plan.index("Exchange"):]
