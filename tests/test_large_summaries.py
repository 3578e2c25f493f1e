"""Statistics added up over tasks agree with those by aggregation of single values."""

from __future__ import annotations

from datetime import date, timedelta

from compare import assert_matches
from ledgerlens.operators.history import with_order
from ledgerlens.operators.large_customers import summarise_large
from ledgerlens.operators.panel import ORD, to_long
from ledgerlens.operators.summaries import FROM_END, summarise
from ledgerlens.schema import KEY

STATS = ["mean", "std", "var", "min", "max", "median", "skew", "first", "last", "last_row", "diff1", "count", "nunique"]


def test_sums_over_tasks_agree_with_aggregates(spark):
    # made up for the test: values of both signs, both zeros, equal values and gaps
    rows = [
        (f"c{c}", date(2020, 1, 1) + timedelta(days=i), c * 100 + i, None if i % 4 == c else (i * i % 11 - 5) / 3,
         [0.0, -0.0, 1e-300, -7.5][i % 4], 0.1 if c else None, None if i % 3 == 0 else f"t{i % 5}")
        for c in range(3) for i in range(1, 30 + c)
    ]
    statements = spark.createDataFrame(
        rows, "customer_ID string, S_2 date, statement_id long, P_2 double, P_3 double, B_1 double, D_63 string")
    ordered, measures = with_order(statements).repartition(5), ["P_2", "P_3", "B_1", "D_63"]
    found = summarise_large(ordered, measures, dict.fromkeys([*STATS, "last_text"])).toPandas()
    expected = summarise(to_long(ordered, [KEY, ORD, FROM_END], measures), dict.fromkeys(STATS), text_last=True).toPandas()
    assert len(found) == 3 * 4
    assert_matches(found, expected, [KEY, "column_name"])
