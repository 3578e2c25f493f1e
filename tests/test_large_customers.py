"""Summaries and profiles give the same rows whether or not a group counts as
too large for one task."""

from __future__ import annotations

import pytest

from compare import assert_matches
from ledgerlens.plans import profiling

BY_COLUMN = ["customer_ID", "column_name"]


def test_large_columns_do_not_change_the_profile(spark, sf0001, monkeypatch):
    plain = profiling.table_profile(spark, sf0001).toPandas()
    sizes = sorted(plain["statements"] - plain["nulls"])
    monkeypatch.setattr(profiling, "MIN_HOT_ROWS", int(sizes[len(sizes) // 2]) - 1)
    assert_matches(profiling.table_profile(spark, sf0001).toPandas(), plain, ["column_name"])
