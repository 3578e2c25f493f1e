"""Comparing distributions: defaulters with other customers, and training
statements with test statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import sequence
from ledgerlens.operators.values import value_counts
from ledgerlens.plans.common import labels, test_panel, train_panel
from ledgerlens.plans.metrics import auc_of
from ledgerlens.plans.sqlparts import NUMERIC_NOT_CAT12, in_list, long_all_cte, long_cte, statements_cte
from ledgerlens.plans.summaries import avg_min_max_table
from ledgerlens.schema import CAT12, KEY, MEASURES
from ledgerlens.workspace import run_folder


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each baseline feature alone tells defaulters from other
    customers: the AUC of its values, to keep only features that do."""
    stats = avg_min_max_table(train_panel(spark, data_dir)).join(labels(spark, data_dir), KEY)
    entries = [F.struct(F.lit(s).alias("statistic"), F.col(s).alias("feature")) for s in ("avg", "min", "max")]
    features = stats.select("column_name", "target", F.inline(F.array(*entries)))
    return auc_of(features, ["column_name", "statistic"], "feature")


CLASS_SEPARATION_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)},
s AS (SELECT l.customer_ID, column_name, any_value(t.target) AS target, avg(value) AS avg, min(value) AS min,
             max(value) AS max
      FROM lng l JOIN train_labels t ON l.customer_ID = t.customer_ID GROUP BY l.customer_ID, column_name),
f AS (SELECT column_name, statistic, target, feature
      FROM s UNPIVOT INCLUDE NULLS (feature FOR statistic IN (avg, min, max))),
p AS (SELECT a.column_name, a.statistic,
             avg(CASE WHEN a.feature > b.feature THEN 1.0 WHEN a.feature = b.feature THEN 0.5 ELSE 0.0 END) AS auc
      FROM f a JOIN f b ON a.column_name = b.column_name AND a.statistic = b.statistic
      WHERE a.target = 1 AND b.target = 0 AND a.feature IS NOT NULL AND b.feature IS NOT NULL
      GROUP BY a.column_name, a.statistic)
SELECT f.column_name, f.statistic, count(*) FILTER (WHERE target = 0 AND feature IS NOT NULL) AS negatives,
       count(*) FILTER (WHERE target = 1 AND feature IS NOT NULL) AS positives, any_value(p.auc) AS auc
FROM f LEFT JOIN p ON f.column_name = p.column_name AND f.statistic = p.statistic
GROUP BY f.column_name, f.statistic
"""


def _share_gap(train: str, test: str) -> Column:
    return F.abs(F.try_divide(train, "train_values") - F.try_divide(test, "test_values"))


def drift_of(train: DataFrame, test: DataFrame, path: str) -> DataFrame:
    """Per measure: the share of missing values in each table, the distance
    of the two distributions (largest gap of the cumulative shares; for
    categoricals half the summed gaps of the shares) and the test statements
    with a categorical value unseen in training.

    Statements are reduced to counts per distinct value, stored at ``path``."""
    value_counts({"train": train, "test": test}, MEASURES).write.parquet(path)
    counts = train.sparkSession.read.parquet(path)
    missing = F.col("value").isNull() & F.col("text_value").isNull()
    sizes = counts.groupBy("column_name").agg(*[
        F.coalesce(F.sum(F.when(rows, F.col(table))), F.lit(0)).alias(f"{table}_{name}")
        for table in ("train", "test") for name, rows in (("nulls", missing), ("values", ~missing))
    ])
    # One row per measure, so this side is always small.
    shares = counts.where(~missing).join(F.broadcast(sizes), "column_name")
    gap = _share_gap("train", "test")
    categorical = F.col("column_name").isin(CAT12)
    by_value = shares.where(categorical).groupBy("column_name").agg(
        (F.sum(gap) / 2).alias("distance"), F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0)).alias("unseen")
    )
    running = sequence(counts.where(~missing & ~categorical).drop("text_value"), ["column_name"], [("value", True)],
                       cumsum=["train", "test"])
    steps = running.join(F.broadcast(sizes), "column_name")
    step = _share_gap("cum_train", "cum_test")
    by_order = steps.groupBy("column_name").agg(F.max(step).alias("distance"), F.lit(None).cast("long").alias("unseen"))
    both_known = (F.col("train_values") > 0) & (F.col("test_values") > 0)

    def null_ratio(table: str) -> Column:
        return F.try_divide(f"{table}_nulls", F.col(f"{table}_nulls") + F.col(f"{table}_values")).alias(f"{table}_null_ratio")

    return sizes.join(by_value.unionByName(by_order), "column_name", "left").select(
        "column_name", null_ratio("train"), null_ratio("test"), F.when(both_known, F.col("distance")).alias("distance"),
        F.when(categorical, F.coalesce("unseen", F.lit(0))).alias("unseen_statements"),
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every measure between training and test statements, to find
    features too unstable to model."""
    path = run_folder(spark, "train_test_drift") + "/value_counts"
    return drift_of(train_panel(spark, data_dir), test_panel(spark, data_dir), path)


TRAIN_TEST_DRIFT_SQL = f"""
WITH {statements_cte('train_statements', 'a')}, {long_all_cte('a', 'la')},
{statements_cte('test_statements', 'b')}, {long_all_cte('b', 'lb')},
v AS (SELECT column_name, value, text_value, sum(1 - t) AS train, sum(t) AS test
      FROM (SELECT *, 0 AS t FROM la UNION ALL SELECT *, 1 AS t FROM lb) GROUP BY column_name, value, text_value),
n AS (SELECT column_name, sum(train) AS train_all, sum(test) AS test_all,
             coalesce(sum(train) FILTER (WHERE value IS NOT NULL OR text_value IS NOT NULL), 0) AS train_n,
             coalesce(sum(test) FILTER (WHERE value IS NOT NULL OR text_value IS NOT NULL), 0) AS test_n
      FROM v GROUP BY column_name),
s AS (SELECT v.*, n.train_n, n.test_n,
             abs(sum(train) OVER w / nullif(train_n, 0) - sum(test) OVER w / nullif(test_n, 0)) AS step,
             abs(train / nullif(train_n, 0) - test / nullif(test_n, 0)) AS gap
      FROM v JOIN n ON v.column_name = n.column_name WHERE value IS NOT NULL OR text_value IS NOT NULL
      WINDOW w AS (PARTITION BY v.column_name ORDER BY value)),
d AS (SELECT column_name, max(step) AS step, sum(gap) / 2 AS gap, sum(test) FILTER (WHERE train = 0) AS unseen
      FROM s GROUP BY column_name)
SELECT n.column_name, 1 - train_n / train_all AS train_null_ratio, 1 - test_n / test_all AS test_null_ratio,
       CASE WHEN n.column_name IN {in_list(CAT12)} THEN gap ELSE step END AS distance,
       CASE WHEN n.column_name IN {in_list(CAT12)} THEN CAST(coalesce(unseen, 0) AS BIGINT) END AS unseen_statements
FROM n LEFT JOIN d ON n.column_name = d.column_name
"""
