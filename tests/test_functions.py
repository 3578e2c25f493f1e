"""Column functions and per-entity statistics on small tables built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.functions.columns import divide, hex_to_long, parse_iso_date, pearson, sample_skew
from ledgerlens.operators.history import with_order
from ledgerlens.operators.panel import ORD, to_long
from ledgerlens.operators.summaries import summarise


def test_parse_iso_date_accepts_only_real_padded_dates(spark):
    texts = ["2017-03-01", "2017-02-30", "2017-13-01", "2017-6-7", "2017/11/05", "05-09-2017", "", "unknown", None,
             "2016-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("s"))).collect()]
    ok = [str(g) if g is not None else None for g in got]
    assert ok == ["2017-03-01", None, None, None, None, None, None, None, None, "2016-02-29"]


def test_divide_signed_infinity_and_zero_over_zero(spark):
    rows = [(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, None), (6.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r[0] for r in df.select(divide(F.col("a"), F.col("b"))).collect()]
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == 2.0
    nulls = [r[0] for r in df.select(divide(F.col("a"), F.col("b"), on_zero="null")).collect()]
    assert nulls[:3] == [None, None, None]


def test_hex_to_long_values(spark):
    keys = ["0" * 48 + "ffffffffffffffff", "a" * 48 + "8000000000000000", "b" * 48 + "7fffffffffffffff",
            "c" * 48 + "00000000000000FF", "c" * 48 + "00000000000000ff"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(hex_to_long(F.col("k"))).collect()]
    assert got == [-1, -9223372036854775808, 9223372036854775807, 255, 255]


def test_sample_skew_matches_pandas(spark):
    groups = {"one": [1.0], "two": [1.0, 5.0], "const": [2.0, 2.0, 2.0], "three": [1.0, 2.0, 6.0],
              "many": [0.3, -1.2, 4.4, 0.0, 2.5, 2.5, 9.1]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("three", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(sample_skew(F.col("v")).alias("s")).collect()}
    for g, vs in groups.items():
        expected = pd.Series(vs).skew()
        if g == "const":
            assert got[g] == 0.0
        elif len(vs) < 3:
            assert got[g] is None
        else:
            assert abs(got[g] - expected) < 1e-12, (g, got[g], expected)
    assert abs(got["three"] - 1.4579) < 1e-4


def test_pearson_skips_incomplete_pairs_and_constant_sides(spark):
    rows = [(1, 1.0, 2.0), (1, 2.0, 4.1), (1, 3.0, 5.9), (1, None, 100.0), (2, 1.0, 3.0), (2, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g int, a double, b double")
    got = {r["g"]: r["c"] for r in df.groupBy("g").agg(pearson(F.col("a"), F.col("b")).alias("c")).collect()}
    expected = np.corrcoef([1.0, 2.0, 3.0], [2.0, 4.1, 5.9])[0, 1]
    assert abs(got[1] - expected) < 1e-12
    assert got[2] is None


def _panel(spark, rows):
    schema = "customer_ID string, S_2 date, statement_id bigint, P_2 float, D_63 string"
    return spark.createDataFrame(rows, schema)


def test_ordered_statistics_follow_date_then_id_and_skip_nulls(spark):
    import datetime as dt

    d = dt.date
    # Rows out of time order on purpose; the last statement's P_2 is null.
    rows = [
        ("a", d(2017, 5, 1), 30, None, None),
        ("a", d(2017, 3, 1), 10, 1.0, "KA"),
        ("a", d(2017, 4, 1), 21, 3.0, "KB "),
        ("a", d(2017, 4, 1), 20, 2.0, None),
        ("b", d(2017, 3, 5), 40, 7.0, "ka"),
        ("c", d(2017, 3, 5), 50, None, None),
    ]
    panel = _panel(spark, rows)
    long = to_long(with_order(panel), ["customer_ID", ORD], ["P_2", "D_63"])
    out = summarise(long, {"last": None, "first": None, "last_row": None, "mean": None, "std": None,
                           "median": None, "count": None, "nunique": None}, text_last=True)
    got = {(r["customer_ID"], r["column_name"]): r for r in out.collect()}
    a = got[("a", "P_2")]
    assert a["last"] == 3.0 and a["first"] == 1.0 and a["last_row"] is None
    assert a["mean"] == 2.0 and a["median"] == 2.0 and a["count"] == 3 and a["nunique"] == 3
    assert abs(a["std"] - 1.0) < 1e-12
    assert got[("a", "D_63")]["last_text"] == "KB " and got[("a", "D_63")]["nunique"] == 2
    assert got[("b", "P_2")]["std"] is None and got[("b", "P_2")]["median"] == 7.0
    c = got[("c", "P_2")]
    assert c["last"] is None and c["median"] is None and c["count"] == 0 and c["nunique"] == 0


def test_summaries_do_not_depend_on_row_order_or_partitions(spark):
    import datetime as dt

    rng = random.Random(7)
    rows = []
    sid = 0
    for cust in range(12):
        n = 40 if cust == 0 else rng.randint(1, 6)
        for _ in range(n):
            sid += 1
            value = None if rng.random() < 0.2 else round(rng.uniform(-5, 5), 3)
            rows.append((f"k{cust}", dt.date(2017, 3, 1) + dt.timedelta(days=rng.randint(0, 300)), sid, value, None))
    expected = None
    for parts, seed in [(1, 1), (5, 2), (11, 3)]:
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        panel = _panel(spark, shuffled).repartition(parts)
        long = to_long(with_order(panel), ["customer_ID", ORD], ["P_2"])
        out = summarise(long, {"last": None, "first": None, "median": None, "mean": None})
        got = sorted((r["customer_ID"], r["last"], r["first"], r["median"], round(r["mean"] or 0, 9))
                     for r in out.collect())
        if expected is None:
            expected = got
        assert got == expected
    pdf = pd.DataFrame(rows, columns=["customer_ID", "S_2", "statement_id", "P_2", "D_63"])
    pdf = pdf.sort_values(["customer_ID", "S_2", "statement_id"])
    brute = {}
    for k, g in pdf.groupby("customer_ID"):
        vals = g["P_2"].dropna()
        brute[k] = (float(np.float32(vals.iloc[-1])) if len(vals) else None,
                    float(np.float32(vals.iloc[0])) if len(vals) else None)
    for k, last, first, _, _ in expected:
        assert (last, first) == brute[k]
