"""Features at month ends, on statements made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerlens.plans.backtesting import features_by_month
from ledgerlens.plans.summaries import numeric_summary_long

ROWS = [
    ("a", date(2017, 3, 5), 1, 1.0, None), ("a", date(2017, 3, 5), 2, 4.0, None), ("a", date(2017, 3, 31), 3, None, None),
    ("a", date(2017, 6, 1), 4, -2.5, 7.0), ("b", date(2017, 5, 2), 5, 1e6, 0.1), ("b", date(2017, 6, 30), 6, 1e6, 0.1),
]
SCHEMA = "customer_ID string, S_2 date, statement_id long, P_2 double, B_1 double"
STATISTICS = ["mean", "std", "min", "max", "last"]


def by_key(df, *key):
    return {tuple(r[k] for k in key): tuple(r[s] for s in STATISTICS) for r in df.collect()}


@pytest.mark.parametrize("hot_threshold", [None, 3])
def test_months_build_on_each_other(spark, hot_threshold):
    panel = spark.createDataFrame(ROWS, SCHEMA)
    found = features_by_month(panel, date(2017, 6, 30), hot_threshold)
    months = by_key(found, "customer_ID", "month_end", "column_name")
    assert len(months) == 2 * (4 + 2)
    march = months["a", date(2017, 3, 31), "P_2"]
    assert march == pytest.approx((2.5, 4.5**0.5, 1.0, 4.0, 4.0))
    assert months["a", date(2017, 4, 30), "P_2"] == months["a", date(2017, 5, 31), "P_2"] == march
    assert months["a", date(2017, 5, 31), "B_1"] == (None,) * 5
    assert months["b", date(2017, 6, 30), "P_2"] == (1e6, 0.0, 1e6, 1e6, 1e6)

    latest = by_key(found.where("month_end = '2017-06-30'"), "customer_ID", "column_name")
    whole = by_key(numeric_summary_long(panel), "customer_ID", "column_name")
    assert latest.keys() == whole.keys()
    for key, values in whole.items():
        assert latest[key] == pytest.approx(values)


def test_later_statements_leave_earlier_months_alone(spark):
    early = spark.createDataFrame(ROWS[:3], SCHEMA)
    late = spark.createDataFrame(ROWS, SCHEMA)
    then = by_key(features_by_month(early, date(2017, 3, 31)), "customer_ID", "month_end", "column_name")
    now = by_key(features_by_month(late, date(2017, 6, 30)), "customer_ID", "month_end", "column_name")
    assert then.items() <= now.items()


def test_no_statements_have_no_history(spark):
    assert features_by_month(spark.createDataFrame([], SCHEMA), None).isEmpty()
