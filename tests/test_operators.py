"""Skew-safe sequence numbering, order statistics, metrics and splits,
checked against brute force on small tables built here."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import exact_quantiles, quantiles_of_large_groups
from ledgerlens.operators.sequence import number_blocks, sequence
from ledgerlens.plans.metrics import auc_logloss_of, gain_curve_of, leaderboard_of, ordered_split_of, random_split_of


def _groups_table(spark, hot_rows=300, seed=3):
    rng = random.Random(seed)
    rows = []
    rid = 0
    for g in range(8):
        n = hot_rows if g == 0 else rng.randint(1, 9)
        for _ in range(n):
            rid += 1
            rows.append((f"g{g}", rng.randint(0, 20), rid, rng.choice([None, 1.0, 2.5, -3.0])))
    return rows, spark.createDataFrame(rows, "g string, t int, id bigint, x double")


def test_sequence_matches_window_brute_force(spark):
    rows, df = _groups_table(spark)
    pdf = pd.DataFrame(rows, columns=["g", "t", "id", "x"]).sort_values(["g", "t", "id"])
    pdf["rn"] = pdf.groupby("g").cumcount() + 1
    pdf["n"] = pdf.groupby("g")["id"].transform("size")
    pdf["lag_t"] = pdf.groupby("g")["t"].shift(1)
    pdf["cum_x"] = pdf["x"].fillna(0).groupby(pdf["g"]).cumsum()
    expected = {r.id: (r.rn, r.n, None if pd.isna(r.lag_t) else int(r.lag_t), r.cum_x) for r in pdf.itertuples()}
    for parts in (1, 4, 13):
        out = sequence(df.repartition(3), ["g"], [("t", True), ("id", True)], lag=["t"], cumsum=["x"],
                       num_partitions=parts)
        got = {r["id"]: (r["seq_rn"], r["seq_n"], r["lag_t"], r["cum_x"]) for r in out.collect()}
        assert got.keys() == expected.keys()
        for k, (rn, n, lag, cum) in expected.items():
            g = got[k]
            assert (g[0], g[1], g[2]) == (rn, n, lag), (parts, k, g, expected[k])
            assert abs(g[3] - cum) < 1e-9


def test_sequence_without_groups_numbers_globally(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"))
    out = sequence(df, [], [("v", False)], num_partitions=6)
    got = sorted((r["v"], r["seq_rn"], r["seq_n"]) for r in out.collect())
    assert got == sorted((499 - i, i + 1, 500) for i in range(500))


def test_sequence_takes_any_column_names_and_ties_and_one_large_group(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "a", "a", "a", "b"]), rng.choice([None, 1.5, float("nan"), -2.0]), i, i % 3, 1)
            for i in range(400)]
    columns = ["part", "group", "row.id", "block", "position"]
    df = spark.createDataFrame(rows, "part string, `group` double, `row.id` bigint, block int, position int")
    out = sequence(df, ["part"], [("group", False), ("row.id", True)], lag=["row.id"], cumsum=["block"], num_partitions=9)
    assert out.columns == [*columns, "seq_rn", "seq_n", "lag_row.id", "cum_block"]
    got = {r[2]: tuple(r[5:]) for r in out.collect()}
    rank = {None: 3, 1.5: 1, -2.0: 2}
    for part in (None, "a", "b"):
        own = sorted((r for r in rows if r[0] == part), key=lambda r: (rank.get(r[1], 0), r[2]))
        total = 0
        for i, r in enumerate(own):
            total += r[3]
            assert got[r[2]] == (i + 1, len(own), own[i - 1][2] if i else None, total)


def test_sequence_orders_long_texts_that_begin_alike(spark):
    texts = ["x" * (60 + i % 9) + str(i) for i in range(300)]
    out = sequence(spark.createDataFrame([(t,) for t in texts], "t string"), [], [("t", False)], num_partitions=7)
    assert [r["t"] for r in out.orderBy("seq_rn").collect()] == sorted(texts, reverse=True)


def test_sequence_moves_rows_once(spark, capsys):
    rows = spark.range(1000).withColumn("g", F.col("id") % 2)
    number_blocks(rows, ["g"], [("id", True)], lag=["id"], cumsum=["id"], num_partitions=5).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in rng.normal(size=501)]
    rows += [("two", 1.0), ("two", 4.0), ("one", 9.0)] + [("ties", 2.0)] * 4 + [("ties", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    got = {r["g"]: r for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g"):
        for name, f in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            assert abs(got[g][name] - np.quantile(part["v"], f)) < 1e-12, (g, name)


def test_quantiles_by_counting_equal_numpy(spark):
    rng = np.random.default_rng(8)
    groups = {
        "outliers": [*rng.normal(size=700), -1e30, 1e35],
        "repeats": [0.0] * 900 + [1.0] * 30 + list(rng.random(70)),
        "close": list(1.0 + np.arange(600) * 2.0**-50),
        "scales": [float(x) for x in 10.0 ** rng.uniform(-30, 30, size=400)],
        "signs": [-0.0, 0.0, 0.0, -1.0],
        "one": [7.0],
        "two": [1.0, 4.0],
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("nothing", None), ("two", None)]
    out = quantiles_of_large_groups(spark.createDataFrame(rows, "g string, v double"), ["g"], "v",
                                    {"low": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "high": 1.0}, small=40)
    got = {r["g"]: tuple(r)[1:] for r in out.collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rtol=1e-14, atol=0), g


def _scored(spark, targets, preds, run=1):
    rows = [(run, f"c{i:03d}", float(p), int(t)) for i, (t, p) in enumerate(zip(targets, preds))]
    return spark.createDataFrame(rows, "run_id bigint, customer_ID string, prediction double, target int")


def test_rank_metric_known_value(spark):
    scored = _scored(spark, [1, 0, 1, 0, 1, 0], [0.9, 0.8, 0.7, 0.6, 0.5, 0.4])
    row = leaderboard_of(gain_curve_of(scored)).collect()[0]
    assert abs(row["default_rank_metric"] - 0.189394) < 1e-6


def test_perfect_ranking_has_normalised_gini_one(spark):
    rng = random.Random(1)
    targets = [rng.randint(0, 1) for _ in range(200)]
    preds = [t + rng.random() * 0.5 for t in targets]
    row = leaderboard_of(gain_curve_of(_scored(spark, targets, preds))).collect()[0]
    assert abs(row["normalized_gini"] - 1.0) < 1e-9


def test_single_class_gives_null_metrics(spark):
    row = leaderboard_of(gain_curve_of(_scored(spark, [1, 1, 1], [0.1, 0.2, 0.3]))).collect()[0]
    assert row["default_rank_metric"] is None and row["top_capture"] is None


def test_auc_counts_ties_as_half(spark):
    rng = random.Random(2)
    targets = [rng.randint(0, 1) for _ in range(150)]
    preds = [round(rng.random(), 1) for _ in range(150)]
    row = auc_logloss_of(_scored(spark, targets, preds)).collect()[0]
    pos = [p for t, p in zip(targets, preds) if t == 1]
    neg = [p for t, p in zip(targets, preds) if t == 0]
    brute = np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg])
    assert abs(row["auc"] - brute) < 1e-12
    clipped = np.clip(preds, 1e-15, 1 - 1e-15)
    y = np.array(targets)
    assert abs(row["logloss"] - np.mean(-(y * np.log(clipped) + (1 - y) * np.log(1 - clipped)))) < 1e-12


def test_splits_are_disjoint_complete_and_partition_independent(spark):
    keys = spark.createDataFrame([(f"{i:05x}",) for i in range(301)], "customer_ID string")
    ordered = {r["customer_ID"]: r["split"] for r in ordered_split_of(keys).collect()}
    assert len(ordered) == 301
    assert sum(v == "train" for v in ordered.values()) == int(np.floor(0.7 * 301)) + 1
    assert all(ordered[f"{i:05x}"] == ("train" if i <= 210 else "validation") for i in range(301))
    a = {r["customer_ID"]: r["split"] for r in random_split_of(keys.repartition(1)).collect()}
    b = {r["customer_ID"]: r["split"] for r in random_split_of(keys.repartition(7)).collect()}
    assert a == b
    assert sum(v == "validation" for v in a.values()) == int(np.ceil(0.2 * 301))


def test_hot_groups_take_the_sequence_path_with_equal_results(spark):
    import datetime as dt

    from ledgerlens.operators.history import with_order

    rows, df = _groups_table(spark)
    panel = df.select(F.col("g").alias("customer_ID"), F.date_add(F.lit(dt.date(2017, 3, 1)), F.col("t")).alias("S_2"),
                      F.col("id").alias("statement_id"))
    plain = {r["statement_id"]: (r["_ord"], r["_n"], r["_from_end"], r["lag_S_2"])
             for r in with_order(panel, lag_date=True).collect()}
    split = {r["statement_id"]: (r["_ord"], r["_n"], r["_from_end"], r["lag_S_2"])
             for r in with_order(panel, lag_date=True, hot_threshold=50).collect()}
    assert plain == split
    q_plain = sorted(tuple(r) for r in exact_quantiles(df.where("x is not null"), ["g"], "x", {"m": 0.5}).collect())
    q_split = sorted(tuple(r) for r in exact_quantiles(df.where("x is not null"), ["g"], "x", {"m": 0.5},
                                                        hot_threshold=50).collect())
    assert q_plain == q_split


def test_repeats_are_removed_without_sorting_whole_files(spark, sf0001, capsys):
    from ledgerlens.plans.common import train_panel

    train_panel(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]
