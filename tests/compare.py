"""Comparing a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["train_statements", "test_statements", "train_labels", "model_scores"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _same(a, b, rel: float) -> bool:
    a_null = a is None or (not isinstance(a, (list, tuple)) and bool(pd.isna(a)))
    b_null = b is None or (not isinstance(b, (list, tuple)) and bool(pd.isna(b)))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_matches(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-6, columns=None):
    columns = columns or [c for c in expected.columns if c in actual.columns]
    assert len(actual) == len(expected), (len(actual), len(expected))
    def norm(df):
        df = df.copy()
        for k in key:
            df[k] = df[k].map(lambda x: str(x)[:10] if hasattr(x, "isoformat") else x)
        return df.set_index(key).sort_index()

    a = norm(actual)
    e = norm(expected)
    assert not a.index.duplicated().any(), "duplicate keys in result"
    assert list(a.index) == list(e.index), "key sets differ"
    bad = []
    for c in columns:
        if c in key:
            continue
        for idx, x, y in zip(a.index, a[c].tolist(), e[c].tolist()):
            if not _same(x, y, rel):
                bad.append((idx, c, x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
