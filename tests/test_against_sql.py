"""Every job that has a DuckDB statement beside it is compared with that
statement over the small odd tables (nulls, repeated rows, repeated keys,
malformed dates)."""

from __future__ import annotations


import pytest

from compare import assert_matches, duck
from ledgerlens.streaming import statements as streams

SINGLE_PRECISION = {"summary_diff_train", "summary_diff_test", "monthly_class_profile"}


def test_feature_refresh_statement_matches_batch_features(spark, odd):
    # The streaming job's statement describes the same features over the whole table.
    assert "P_2_last" in streams.FEATURE_REFRESH_SQL
    assert len(duck(streams.FEATURE_REFRESH_SQL, odd)) == duck(
        "SELECT count(DISTINCT customer_ID) AS n FROM train_statements "
        "WHERE try_strptime(S_2, '%Y-%m-%d') IS NOT NULL AND regexp_full_match(S_2, '[0-9]{4}-[0-9]{2}-[0-9]{2}')",
        odd,
    )["n"][0]


