"""Profiling jobs: missing values, category frequencies, monthly class trends,
column profiles and feature correlation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import as_text, nan_to_null
from ledgerlens.operators.hot import MIN_HOT_ROWS
from ledgerlens.operators.panel import to_long
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.operators.values import value_counts as measure_values
from ledgerlens.plans.common import labels, raw_train, test_panel, train_panel
from ledgerlens.plans.sqlparts import NUMERIC_NOT_CAT12, long_cte, statements_cte
from ledgerlens.plans.summaries import NUMERIC_SUMMARY_SQL, numeric_summary_table
from ledgerlens.schema import CAT12, DATE, KEY, LABEL, MEASURES, SEQ, TEXT_CODES
from ledgerlens.sources.statements import valid_date_rows
from ledgerlens.workspace import cut_lineage, run_folder


def null_ratios(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Null (or NaN) count and ratio of each column over the valid statements
    of ``raw``, one row per column. Each row becomes a bitmap of its missing
    values before repeated statements are removed, so only ids and bitmaps are
    shuffled."""
    def missing(c: str) -> Column:
        col = F.col(c)
        return (nan_to_null(col) if isinstance(raw.schema[c].dataType, (T.FloatType, T.DoubleType)) else col).isNull()

    bits = {c: (f"_bits{i // 63}", i % 63) for i, c in enumerate(columns)}
    words = {}
    for c, (word, bit) in bits.items():
        words.setdefault(word, []).append(F.when(missing(c), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    maps = valid_date_rows(raw).select(SEQ, *[reduce(Column.bitwiseOR, flags).alias(w) for w, flags in words.items()])
    once = maps.groupBy(SEQ).agg(*[F.first(w).alias(w) for w in words])
    counts = once.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.coalesce(F.sum(F.getbit(word, F.lit(bit)).cast("long")), F.lit(0)).alias(c) for c, (word, bit) in bits.items()
    ])
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}`").alias("null_count"),
            F.try_divide(F.col(f"`{c}`"), F.col("_rows")).alias("null_ratio"),
        )
        for c in columns
    ])))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and ratio of every measure over the statement panel."""
    raw = raw_train(spark, data_dir)
    return null_ratios(raw, [m for m in MEASURES if m in raw.columns])


NULL_PROFILE_SQL = f"""
WITH {statements_cte('train_statements')}
SELECT column_name, CAST(sum(miss) AS BIGINT) AS null_count, avg(miss) AS null_ratio
FROM (SELECT {', '.join(f'CAST({m} IS NULL AS DOUBLE) AS {m}' for m in MEASURES)} FROM stm)
UNPIVOT (miss FOR column_name IN ({', '.join(MEASURES)}))
GROUP BY column_name
"""


def sparse_drop_list(raw: DataFrame, limit: float = 0.5) -> DataFrame:
    """Null ratio of each numeric measure over the valid statements of ``raw``
    and whether it lies strictly above ``limit``."""
    nums = [m for m in MEASURES if m in raw.columns and m not in CAT12]
    return null_ratios(raw, nums).select(
        "column_name", "null_ratio", (F.col("null_ratio") > limit).alias("dropped")
    )


def dropped_columns(drop_list: DataFrame) -> list[str]:
    """Names to drop: at most one per column of the panel, a bounded collect."""
    return [r["column_name"] for r in drop_list.where("dropped").select("column_name").collect()]


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide on training statements which numeric measures are mostly
    missing, write both panels without them, and return the decisions."""
    train = train_panel(spark, data_dir)
    root = run_folder(spark, "drop_sparse_columns")
    decisions = sparse_drop_list(raw_train(spark, data_dir))
    decisions.write.parquet(root + "/drop_list")
    decisions = spark.read.parquet(root + "/drop_list")
    drop = dropped_columns(decisions)
    train.drop(*drop).write.parquet(root + "/train_panel")
    test_panel(spark, data_dir).drop(*drop).write.parquet(root + "/test_panel")
    return decisions


DROP_SPARSE_COLUMNS_SQL = f"""
WITH {statements_cte('train_statements')},
r AS (SELECT column_name, avg(miss) AS null_ratio
      FROM (SELECT {', '.join(f'CAST({m} IS NULL AS DOUBLE) AS {m}' for m in NUMERIC_NOT_CAT12)} FROM stm)
      UNPIVOT (miss FOR column_name IN ({', '.join(NUMERIC_NOT_CAT12)}))
      GROUP BY column_name)
SELECT column_name, null_ratio, null_ratio > 0.5 AS dropped FROM r
"""


def drop_sparse_features(spark: SparkSession, data_dir: str, limit: float = 0.4) -> DataFrame:
    """Null ratio over customers of every numeric-summary feature; features
    strictly above ``limit`` are dropped from the written feature table."""
    wide = numeric_summary_table(train_panel(spark, data_dir))
    root = run_folder(spark, "drop_sparse_features")
    wide.write.parquet(root + "/features")
    wide = spark.read.parquet(root + "/features")
    features = [c for c in wide.columns if c != KEY]
    ratios = wide.agg(*[F.avg(F.col(f"`{c}`").isNull().cast("double")).alias(c) for c in features])
    decisions = ratios.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_ratio")) for c in features
    ]))).withColumn("dropped", F.col("null_ratio") > limit)
    decisions.write.parquet(root + "/drop_list")
    decisions = spark.read.parquet(root + "/drop_list")
    wide.drop(*dropped_columns(decisions)).write.parquet(root + "/pruned_features")
    return decisions


DROP_SPARSE_FEATURES_SQL = f"""
WITH ns AS ({NUMERIC_SUMMARY_SQL}),
r AS (SELECT column_name || '_' || stat AS column_name, avg(CAST(v IS NULL AS DOUBLE)) AS null_ratio
      FROM (SELECT column_name, mean, std, min, max, median, skew, last, first FROM ns)
      UNPIVOT INCLUDE NULLS (v FOR stat IN (mean, std, min, max, median, skew, last, first))
      GROUP BY 1)
SELECT column_name, null_ratio, null_ratio > 0.4 AS dropped FROM r
"""


def _category_long(panel: DataFrame) -> DataFrame:
    cats = [c for c in CAT12 if c in panel.columns]
    entries = [
        F.struct(F.lit(c).alias("column_name"), as_text(F.col(c), panel.schema[c].dataType).alias("value"))
        for c in cats
    ]
    return panel.select("*", F.inline(F.array(*entries))).where(F.col("value").isNotNull())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per categorical value (text; case and spaces kept)."""
    long = _category_long(train_panel(spark, data_dir).select(*[c for c in CAT12]))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("statement_count"))


def _duck_cat_long(source: str) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, * FROM {source} WHERE {c} IS NOT NULL"
             for c in CAT12]
    return " UNION ALL ".join(parts)


VALUE_COUNTS_SQL = f"""
WITH {statements_cte('train_statements')}
SELECT column_name, value, count(*) AS statement_count FROM ({_duck_cat_long('stm')}) GROUP BY column_name, value
"""


def category_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per categorical value and label class."""
    panel = train_panel(spark, data_dir).select(KEY, *CAT12).join(labels(spark, data_dir), KEY, "inner")
    long = _category_long(panel)
    return long.groupBy("column_name", "value", F.col(LABEL).cast("int").alias(LABEL)).agg(
        F.count(F.lit(1)).alias("statement_count")
    )


CATEGORY_BY_LABEL_SQL = f"""
WITH {statements_cte('train_statements')},
j AS (SELECT s.*, l.target FROM stm s JOIN train_labels l ON s.customer_ID = l.customer_ID)
SELECT column_name, value, target, count(*) AS statement_count FROM ({_duck_cat_long('j')})
GROUP BY column_name, value, target
"""


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _labelled_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_panel(spark, data_dir).join(labels(spark, data_dir), KEY).withColumn("month", F.trunc(DATE, "month"))


def _monthly_long(labelled: DataFrame) -> DataFrame:
    return to_long(labelled, [LABEL, "month"], [m for m in MEASURES if m in labelled.columns and m not in CAT12])


def monthly_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, max and min of every numeric measure per month
    and label class. Medians of more than ``MIN_HOT_ROWS`` values are found
    by counting, so no large month is sorted or held by one task."""
    folder = run_folder(spark, "monthly_class_profile")
    # Medians of large groups read the statements several times.
    long = _monthly_long(_stored(_labelled_months(spark, data_dir), folder + "/statements"))
    keys = [LABEL, "month", "column_name"]
    basic = _stored(long.groupBy(*keys).agg(
        F.avg("value").alias("mean"), F.max("value").alias("max"), F.min("value").alias("min"),
        F.count("value").alias("_rows"),
    ), folder + "/moments")
    med = exact_quantiles(long.where("value is not null"), keys, "value", {"median": 0.5},
                          hot_threshold=MIN_HOT_ROWS, extremes=basic)
    return basic.join(med, keys, "left").select(
        F.col(LABEL).cast("int").alias(LABEL), "month", "column_name", "mean", "median",
        F.col("max").cast("float").alias("max"), F.col("min").cast("float").alias("min"),
    )


MONTHLY_CLASS_PROFILE_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)}
SELECT target, date_trunc('month', S_2) AS month, column_name, avg(value) AS mean, median(value) AS median,
       CAST(max(value) AS FLOAT) AS max, CAST(min(value) AS FLOAT) AS min
FROM lng l JOIN train_labels t ON l.customer_ID = t.customer_ID
GROUP BY target, date_trunc('month', S_2), column_name
"""


def monthly_class_profile_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """The monthly class profile with ``percentile_approx`` medians: bounded
    sketch memory per group, rank error about 1 / accuracy of the count."""
    long = _monthly_long(_labelled_months(spark, data_dir))
    out = long.groupBy(LABEL, "month", "column_name").agg(
        F.avg("value").alias("mean"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_approx"),
        F.max("value").cast("float").alias("max"),
        F.min("value").cast("float").alias("min"),
    )
    return out.select(F.col(LABEL).cast("int").alias(LABEL), "month", "column_name", "mean", "median_approx", "max", "min")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every measure over all statements: counts, missing and
    distinct values, moments and interpolated quartiles (numeric columns)."""
    folder = run_folder(spark, "table_profile")
    # Quartiles of large columns read the statements several times.
    panel = _stored(train_panel(spark, data_dir), folder + "/statements")
    measures = [m for m in MEASURES if m in panel.columns]
    long = to_long(panel, [], measures)
    present = F.col("value").isNotNull() | F.col("text_value").isNotNull()
    distinct = measure_values({"statements": panel}, measures).groupBy("column_name").agg(F.count_if(present).alias("distinct"))
    basic = _stored(long.groupBy("column_name").agg(
        F.count("value").alias("_rows"),
        F.count(F.lit(1)).alias("statements"),
        F.count_if(~present).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).join(distinct, "column_name"), folder + "/moments")
    q = exact_quantiles(long.where("value is not null"), ["column_name"], "value",
                        {"q1": 0.25, "median": 0.5, "q3": 0.75}, hot_threshold=MIN_HOT_ROWS, extremes=basic)
    out = basic.join(q, "column_name", "left")
    return out.select(
        "column_name", F.substring("column_name", 1, 1).alias("family"), "statements", "nulls", "distinct",
        "mean", "std", "min", "q1", "median", "q3", "max",
    )


TABLE_PROFILE_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte([m for m in MEASURES if m not in TEXT_CODES])},
num AS (SELECT column_name, count(*) AS statements, count(*) - count(value) AS nulls, count(DISTINCT value) AS "distinct",
               avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
               quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3, max(value) AS max
        FROM lng GROUP BY column_name),
txt AS (SELECT 'D_63' AS column_name, count(*) AS statements, count(*) - count(D_63) AS nulls,
               count(DISTINCT D_63) AS "distinct" FROM stm
        UNION ALL
        SELECT 'D_64', count(*), count(*) - count(D_64), count(DISTINCT D_64) FROM stm)
SELECT column_name, left(column_name, 1) AS family, statements, nulls, "distinct", mean, std, min, q1, median, q3, max
FROM num
UNION ALL
SELECT column_name, left(column_name, 1), statements, nulls, "distinct", NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM txt
"""


CORRELATION_STATS = ["mean", "min", "max", "first", "last"]
#: Tasks among which sums of pairs are computed; more even out differences in speed.
TASKS_PER_CORE = 2


def _pair_sums(wide: DataFrame, blocks: list[list[str]]) -> DataFrame:
    """Masked Gram sums of every pair of features in a block, a feature with
    itself included (numpy), in one pass over the rows. A task reads many
    input partitions one after another and adds them up before it sends its
    sums, so the shuffle grows with the cores of the cluster, not with the
    data. Values are shifted by about each feature's median first, which
    keeps the one-pass sums numerically stable, also beside a far outlier."""
    names = [c for block in blocks for c in block]
    schema = T.StructType([
        T.StructField("block", T.IntegerType()),
        T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
        T.StructField("n", T.DoubleType()), T.StructField("sa", T.DoubleType()),
        T.StructField("sb", T.DoubleType()), T.StructField("saa", T.DoubleType()),
        T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType()),
    ])
    # One row, one value per feature: a bounded collect.
    shift = wide.agg(*[F.percentile_approx(f"`{c}`", 0.5, 100).alias(c) for c in names]).first()
    offsets = {c: 0.0 if shift[c] is None else float(shift[c]) for c in names}

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: list = [None] * len(blocks)
        for pdf in batches:
            for b, block in enumerate(blocks):
                x = pdf[block].to_numpy(dtype="float64", na_value=np.nan) - np.array([offsets[c] for c in block])
                m = (~np.isnan(x)).astype("float64")
                x = np.nan_to_num(x)
                part = (m.T @ m, x.T @ m, (x * x).T @ m, x.T @ x)
                acc[b] = part if acc[b] is None else tuple(u + v for u, v in zip(acc[b], part))
        for b, sums in enumerate(acc):
            if sums is None:
                continue
            mm, xm, x2m, xx = sums
            i, j = np.tril_indices(len(blocks[b]))  # i >= j: a is feature i (later), b is feature j
            yield pd.DataFrame({
                "block": np.full(len(i), b, dtype="int32"), "i": i.astype("int32"), "j": j.astype("int32"),
                "n": mm[i, j], "sa": xm[i, j], "sb": xm[j, i],
                "saa": x2m[i, j], "sbb": x2m[j, i], "sab": xx[i, j],
            })

    tasks = wide.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    values = wide.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in names])
    return values.coalesce(tasks).mapInPandas(gram, schema).groupBy("block", "i", "j").agg(
        *[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]]
    )


def _correlation() -> Column:
    """Pearson correlation of a pair from its sums; NULL for fewer than two rows or a constant."""
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    tiny = 1e-12
    ok = (n >= 2) & (va > tiny * F.col("saa")) & (vb > tiny * F.col("sbb"))
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))


def statistic_correlation(wide: DataFrame, measures: list[str], stats: list[str]) -> DataFrame:
    """``(statistic, col_a, col_b, corr)`` for every two features
    ``<measure>_<statistic>`` of one statistic, the later column first."""
    sums = _pair_sums(wide, [[f"{c}_{s}" for c in measures] for s in stats]).where("i > j")
    stat = F.element_at(F.array(*[F.lit(s) for s in stats]), F.col("block") + 1)
    measure = F.array(*[F.lit(c) for c in measures])
    return sums.select(
        stat.alias("statistic"),
        F.concat_ws("_", F.element_at(measure, F.col("i") + 1), stat).alias("col_a"),
        F.concat_ws("_", F.element_at(measure, F.col("j") + 1), stat).alias("col_b"),
        _correlation().alias("corr"),
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of summary features with the same statistic, as
    a strict lower triangle (later column against earlier column)."""
    panel = train_panel(spark, data_dir)
    nums = [m for m in MEASURES if m in panel.columns and m not in CAT12]
    wide = _stored(numeric_summary_table(panel, CORRELATION_STATS), run_folder(spark, "feature_correlation") + "/features")
    return statistic_correlation(wide, nums, CORRELATION_STATS)


#: Families profiled together, beside each family alone.
FAMILY_PAIRS = [("S", "B"), ("B", "D")]


def _families_meet(a: Column, b: Column) -> Column:
    pairs = [(a == x) & (b == y) | (a == y) & (b == x) for x, y in FAMILY_PAIRS]
    return reduce(Column.__or__, pairs, a == b)


def family_pairs(panel: DataFrame, measures: list[str]) -> DataFrame:
    """How any two measures of families profiled together correlate, and how
    their missing values do."""
    sums = cut_lineage(_pair_sums(panel, [measures]))
    names = F.array(*[F.lit(c) for c in measures])
    present = sums.where("i = j").select(F.col("i").alias("k"), F.col("n").alias("present"))
    of_a, of_b = (present.select(F.col("k").alias(k), F.col("present").alias(f"n{k}")) for k in ("i", "j"))
    pairs = sums.where("i > j").join(F.broadcast(of_a), "i").join(F.broadcast(of_b), "j").withColumns({
        "col_a": F.element_at(names, F.col("i") + 1), "col_b": F.element_at(names, F.col("j") + 1), "all": F.lit(panel.count()),
    })
    # Presence correlates as absence does. Counts are whole numbers, so a constant gives exactly 0.
    cov = F.col("n") * F.col("all") - F.col("ni") * F.col("nj")
    spread = [F.col(c) * (F.col("all") - F.col(c)) for c in ("ni", "nj")]
    return pairs.where(_families_meet(F.left("col_a", F.lit(1)), F.left("col_b", F.lit(1)))).select(
        "col_a", "col_b", F.col("n").cast("long").alias("both"), _correlation().alias("corr"),
        F.when((spread[0] > 0) & (spread[1] > 0), cov / F.sqrt(spread[0]) / F.sqrt(spread[1])).alias("null_corr"),
    )


def family_pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of values and of missing values within column families, of
    spend with balance and of balance with delinquency."""
    panel = _stored(train_panel(spark, data_dir), run_folder(spark, "family_pair_profile") + "/statements")
    return family_pairs(panel, [m for m in MEASURES if m in panel.columns and m not in CAT12])


FAMILY_PAIR_PROFILE_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)},
v AS (SELECT statement_id, column_name, value, list_position({NUMERIC_NOT_CAT12}, column_name) AS k, left(column_name, 1) AS f FROM lng),
p AS (SELECT a.column_name AS col_a, b.column_name AS col_b,
             CASE WHEN b.value IS NOT NULL THEN a.value END AS x, CASE WHEN a.value IS NOT NULL THEN b.value END AS y,
             CAST(a.value IS NULL AS INT) AS m, CAST(b.value IS NULL AS INT) AS o
      FROM v a JOIN v b ON a.statement_id = b.statement_id AND a.k > b.k
       AND (a.f = b.f OR least(a.f, b.f) || greatest(a.f, b.f) IN ('BS', 'BD')))
SELECT col_a, col_b, count(x) AS both,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr,
       CASE WHEN min(m) < max(m) AND min(o) < max(o) THEN corr(m, o) END AS null_corr
FROM p GROUP BY col_a, col_b
"""


def histograms(panel: DataFrame, measures: list[str], bins: int = 50) -> DataFrame:
    """Equally wide bins from the smallest to the largest finite value of each
    measure, empty ones included, with the statements in each."""
    long = to_long(panel, [], measures).where(F.abs("value") < float("inf"))
    ends = cut_lineage(long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi")))

    def lower(i: Column) -> Column:
        return F.col("lo") + (i * (F.col("hi") - F.col("lo"))) / bins

    # Rounding may put a value one bin off its edges.
    near = F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins)
    near = F.least(F.greatest(near, F.lit(0)), F.lit(bins - 1))
    fitting = F.when((near < bins - 1) & (F.col("value") >= lower(near + 1)), near + 1).when(F.col("value") < lower(near), near - 1).otherwise(near)
    placed = F.when(F.col("lo") == F.col("hi"), F.lit(0)).otherwise(fitting)
    # One row per measure: at most as many as the table has columns.
    counts = long.join(F.broadcast(ends), "column_name").groupBy("column_name", placed.cast("int").alias("bin")).count()
    last = F.when(F.col("lo") == F.col("hi"), F.lit(0)).otherwise(F.lit(bins - 1))
    edges = ends.withColumn("bin", F.explode(F.sequence(F.lit(0), last)))
    return edges.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", lower(F.col("bin")).alias("lower"), F.coalesce("count", F.lit(0)).alias("count")
    )


def measure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of every numeric measure over all statements."""
    panel = _stored(train_panel(spark, data_dir), run_folder(spark, "measure_histogram") + "/statements")
    return histograms(panel, [m for m in MEASURES if m in panel.columns and m not in CAT12])


MEASURE_HISTOGRAM_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)},
v AS (SELECT column_name, value FROM lng WHERE isfinite(value)),
e AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM v GROUP BY column_name),
b AS (SELECT column_name, bin, lo + (bin * (hi - lo)) / 50 AS lower
      FROM e, range(50) AS r(bin) WHERE lo < hi OR bin = 0),
placed AS (SELECT v.column_name, max(b.bin) AS bin FROM (SELECT *, row_number() OVER () AS id FROM v) v
           JOIN b ON v.column_name = b.column_name AND b.lower <= v.value GROUP BY v.column_name, v.id)
SELECT b.column_name, CAST(b.bin AS INT) AS bin, b.lower, count(p.bin) AS count
FROM b LEFT JOIN placed p ON b.column_name = p.column_name AND b.bin = p.bin GROUP BY ALL
"""


def head_sample(spark: SparkSession, data_dir: str, n: int = 26000) -> DataFrame:
    """The first ``n`` statements by customer, date and id (a top-k: each
    partition keeps its best ``n`` before the merge)."""
    panel = train_panel(spark, data_dir)
    return panel.select(SEQ, KEY, DATE).orderBy(KEY, DATE, SEQ).limit(n)


HEAD_SAMPLE_SQL = f"""
WITH {statements_cte('train_statements')}
SELECT statement_id, customer_ID, S_2 FROM stm ORDER BY customer_ID, S_2, statement_id LIMIT 26000
"""
