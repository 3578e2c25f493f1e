"""Statistics of whole histories agree with those by aggregation."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from compare import assert_matches
from ledgerlens.operators import customers
from ledgerlens.operators.customers import array_order, summarise_customers, summary_arrays, widened
from ledgerlens.operators.history import with_order
from ledgerlens.plans.summaries import snapshot_table

STATS = ["mean", "std", "var", "min", "max", "median", "skew", "first", "last", "last_row", "diff1", "count", "nunique"]


@pytest.fixture
def statements(spark):
    # made up for the test: histories of 0 to 24 values with gaps, equal values and texts
    rows = [
        (f"c{c}", date(2020, 1, 1) + timedelta(days=i), c * 100 + i, None if (c + i) % 4 == 0 else float(i * i % 7) / 3,
         0.1 if c % 2 else None, None if i % 3 == 0 else f"t{i % 5}")
        for c in range(1, 25) for i in range(c)
    ]
    return spark.createDataFrame(rows, "customer_ID string, S_2 date, statement_id long, P_2 double, B_1 double, D_63 string")


@pytest.mark.parametrize("cells", [customers.CELLS, 1])
def test_histories_agree_with_aggregates(spark, statements, monkeypatch, cells):
    monkeypatch.setattr(customers, "CELLS", cells)
    ordered, measures = with_order(statements), ["P_2", "B_1", "D_63"]
    found = [summarise_customers(ordered, measures, dict.fromkeys(STATS), text_last=True, bounded=b).toPandas() for b in (True, False)]
    assert len(found[0]) == 24 * 3
    assert_matches(found[0], found[1], ["customer_ID", "column_name"])


def test_a_customer_may_span_batches(spark, statements):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = summarise_customers(with_order(statements), ["P_2"], {"count": None, "last_row": None}, bounded=True).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = statements.toPandas().groupby("customer_ID")["P_2"].count()
    assert dict(zip(found["customer_ID"], found["count"])) == expected.to_dict()


def test_large_customers_have_the_same_wide_features(statements):
    ordered, measures, stats = with_order(statements), ["D_63", "P_2", "B_1"], ["mean", "diff1", "count", "last_text"]
    names = array_order(ordered, measures)
    wide = [
        widened(summary_arrays(ordered, measures, stats, bounded=b), names, [(m, s) for m in measures for s in stats]).toPandas()
        for b in (True, False)
    ]
    assert wide[0]["D_63_last_text"].notna().any() and wide[0]["P_2_mean"].notna().any()
    assert_matches(wide[0], wide[1], ["customer_ID"])


def test_large_customers_have_the_same_snapshot(statements):
    found = [snapshot_table(statements, hot).toPandas() for hot in (None, 12)]
    assert found[0]["S_2_period"].max() == 23
    assert_matches(found[0], found[1], ["customer_ID", "column_name"])
