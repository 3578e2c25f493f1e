"""Model-run evaluation: the weighted gain curve, the default-prediction rank
metric, AUC and log loss, and the train-validation splits.

Running sums over a run's ranked customers use the skew-safe sequence
operator: a run holds a large share of all scores, so a window partitioned
by run alone would put it on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import sequence
from ledgerlens.plans.common import labels, scores, train_panel
from ledgerlens.plans.sqlparts import statements_cte
from ledgerlens.schema import KEY, LABEL

NEGATIVE_WEIGHT = 20
TOP_SHARE = 0.04


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with a prediction and a label; repeated rows once."""
    s = scores(spark, data_dir).where(F.col("prediction").isNotNull()).dropDuplicates(["run_id", KEY])
    return s.join(labels(spark, data_dir), KEY, "inner").select("run_id", KEY, "prediction", F.col(LABEL).cast("int"))


def gain_curve_of(scored: DataFrame, negative_weight: int = NEGATIVE_WEIGHT) -> DataFrame:
    """Per run, rows ranked by prediction (descending, ties by key) with the
    running weight and running positives and their shares."""
    weighted = scored.withColumn(
        "weight", F.when(F.col(LABEL) == 0, F.lit(negative_weight)).otherwise(F.lit(1)).cast("int")
    ).withColumn("positive", F.col(LABEL).cast("int"))
    ranked = sequence(weighted, ["run_id"], [("prediction", False), (KEY, True)], cumsum=["weight", "positive"])
    # One row per run: the set of runs does not grow with the data.
    totals = weighted.groupBy("run_id").agg(
        F.sum("weight").alias("_W"), F.sum("positive").alias("_P")
    )
    return ranked.join(F.broadcast(totals), "run_id").select(
        "run_id", KEY, "prediction", LABEL,
        F.col("seq_rn").alias("rank"),
        "weight",
        F.col("cum_weight").alias("cum_weight"),
        (F.col("cum_weight") / F.col("_W")).alias("random"),
        F.col("cum_positive").alias("cum_positives"),
        F.when(F.col("_P") > 0, F.col("cum_positive") / F.col("_P")).alias("lorentz"),
        F.col("_W").alias("total_weight"),
        F.col("_P").alias("total_positives"),
    )


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted cumulative gain curve of every model run."""
    return gain_curve_of(scored_rows(spark, data_dir)).select(
        "run_id", KEY, "rank", "weight", "cum_weight", "random", "cum_positives", "lorentz"
    )


_SCORED_SQL = """
scored AS (SELECT DISTINCT m.run_id, m.customer_ID, m.prediction, l.target
           FROM model_scores m JOIN train_labels l ON m.customer_ID = l.customer_ID
           WHERE m.prediction IS NOT NULL),
w AS (SELECT *, CASE WHEN target = 0 THEN 20 ELSE 1 END AS weight FROM scored),
c AS (SELECT *, row_number() OVER o AS rank, sum(weight) OVER o AS cw, sum(target) OVER o AS cp,
             sum(weight) OVER (PARTITION BY run_id) AS W, sum(target) OVER (PARTITION BY run_id) AS P
      FROM w WINDOW o AS (PARTITION BY run_id ORDER BY prediction DESC, customer_ID
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

GAIN_CURVE_SQL = f"""
WITH {_SCORED_SQL}
SELECT run_id, customer_ID, rank, weight, cw AS cum_weight, cw / W AS random, cp AS cum_positives,
       CASE WHEN P > 0 THEN cp / P END AS lorentz
FROM c
"""


def leaderboard_of(curve: DataFrame, negative_weight: int = NEGATIVE_WEIGHT, top_share: float = TOP_SHARE) -> DataFrame:
    """Top-share capture, weighted Gini, its normalised form and their mean."""
    W, P = F.first("total_weight").cast("double"), F.first("total_positives").cast("double")
    cutoff = F.floor(F.col("total_weight") * F.lit(top_share))
    agg = curve.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.first("total_positives").cast("long").alias("positives"),
        W.alias("_W"), P.alias("_P"),
        F.sum(F.when(F.col("cum_weight") <= cutoff, F.col(LABEL)).otherwise(0)).alias("_top_pos"),
        F.sum(
            (F.try_divide(F.col("cum_positives"), F.col("total_positives"))
             - F.col("cum_weight") / F.col("total_weight")) * F.col("weight")
        ).alias("_gini"),
    )
    both = (F.col("_P") > 0) & (F.col("_P") < F.col("customers"))
    gini_max = (F.col("_W") - F.col("_P")) * (F.col("_W") + 1 - negative_weight) / (2 * F.col("_W"))
    top = F.col("_top_pos") / F.col("_P")
    norm = F.col("_gini") / gini_max
    return agg.select(
        "run_id", "customers", "positives",
        F.when(both, top).alias("top_capture"),
        F.when(both, F.col("_gini")).alias("gini"),
        F.when(both, gini_max).alias("gini_max"),
        F.when(both, norm).alias("normalized_gini"),
        F.when(both, 0.5 * (norm + top)).alias("default_rank_metric"),
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-prediction rank metric of every model run."""
    return leaderboard_of(gain_curve_of(scored_rows(spark, data_dir)))


RUN_LEADERBOARD_SQL = f"""
WITH {_SCORED_SQL},
a AS (SELECT run_id, count(*) AS customers, any_value(P) AS positives, CAST(any_value(W) AS DOUBLE) AS W,
             CAST(any_value(P) AS DOUBLE) AS Pd,
             sum(CASE WHEN cw <= floor(0.04 * W) THEN target ELSE 0 END) AS top_pos,
             sum((cp / P - cw / W) * weight) AS gini
      FROM c GROUP BY run_id)
SELECT run_id, customers, positives,
       CASE WHEN Pd > 0 AND Pd < customers THEN top_pos / Pd END AS top_capture,
       CASE WHEN Pd > 0 AND Pd < customers THEN gini END AS gini,
       CASE WHEN Pd > 0 AND Pd < customers THEN (W - Pd) * (W + 1 - 20) / (2 * W) END AS gini_max,
       CASE WHEN Pd > 0 AND Pd < customers THEN gini / ((W - Pd) * (W + 1 - 20) / (2 * W)) END AS normalized_gini,
       CASE WHEN Pd > 0 AND Pd < customers
            THEN 0.5 * (gini / ((W - Pd) * (W + 1 - 20) / (2 * W)) + top_pos / Pd) END AS default_rank_metric
FROM a
"""


def auc_of(scored: DataFrame, groups: list[str], score: str) -> DataFrame:
    """``negatives``, ``positives`` and exact ``auc`` (ties count one half)
    per group, over rows that have a score; NULL without both classes.

    Rows are first reduced to class counts per distinct score (partial
    aggregation), then a running count of negatives below each score comes
    from the sequence operator."""
    y = F.when(F.col(score).isNotNull(), F.col(LABEL))
    levels = scored.groupBy(*groups, score).agg(
        F.coalesce(F.sum(y), F.lit(0)).cast("long").alias("pos"),
        F.coalesce(F.sum(1 - y), F.lit(0)).cast("long").alias("neg"),
    )
    ranked = sequence(levels, groups, [(score, True)], cumsum=["neg"])
    below = F.col("cum_neg") - F.col("neg")
    counts = ranked.groupBy(*groups).agg(
        F.sum("neg").alias("negatives"), F.sum("pos").alias("positives"),
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_hits"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return counts.select(*groups, "negatives", "positives", F.when(pairs > 0, F.col("_hits") / pairs).alias("auc"))


def auc_logloss_of(scored: DataFrame, group: str = "run_id") -> DataFrame:
    """Exact AUC (ties count one half) and clipped log loss per group."""
    p = F.col("prediction")
    y = F.col(LABEL)
    eps = 1e-15
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    loss = scored.groupBy(group).agg(
        F.avg(-(y * F.log(clipped) + (1 - y) * F.log(1 - clipped))).alias("logloss"),
        F.sum(y).alias("_P"), F.count(F.lit(1)).alias("_n"),
    )
    return auc_of(scored, [group], "prediction").join(loss, group).select(group, "auc", "logloss")


def auc_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and binary log loss of each model run."""
    return auc_logloss_of(scored_rows(spark, data_dir))


AUC_LOGLOSS_SQL = """
WITH scored AS (SELECT DISTINCT m.run_id, m.customer_ID, m.prediction, l.target
                FROM model_scores m JOIN train_labels l ON m.customer_ID = l.customer_ID
                WHERE m.prediction IS NOT NULL),
pairs AS (SELECT a.run_id, avg(CASE WHEN a.prediction > b.prediction THEN 1.0
                                   WHEN a.prediction = b.prediction THEN 0.5 ELSE 0.0 END) AS auc
          FROM scored a JOIN scored b ON a.run_id = b.run_id AND a.target = 1 AND b.target = 0
          GROUP BY a.run_id),
ll AS (SELECT run_id, avg(-(target * ln(least(greatest(prediction, 1e-15), 1 - 1e-15))
                        + (1 - target) * ln(1 - least(greatest(prediction, 1e-15), 1 - 1e-15)))) AS logloss
       FROM scored GROUP BY run_id)
SELECT ll.run_id, pairs.auc, ll.logloss FROM ll LEFT JOIN pairs ON ll.run_id = pairs.run_id
"""


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with a valid statement and a label."""
    customers = train_panel(spark, data_dir).select(KEY).distinct()
    return customers.join(labels(spark, data_dir), KEY, "inner")


def ordered_split_of(customers: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Customers in key order: position i trains when i <= floor(share * n)."""
    seq = sequence(customers.select(KEY), [], [(KEY, True)])
    cut = F.floor(F.col("seq_n") * F.lit(train_share))
    split = F.when(F.col("seq_rn") - 1 <= cut, "train").otherwise("validation")
    return seq.select(KEY, split.alias("split"))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 70/30 split of labelled customers in key order."""
    return ordered_split_of(labelled_customers(spark, data_dir))


ORDERED_SPLIT_SQL = f"""
WITH {statements_cte('train_statements')},
c AS (SELECT DISTINCT s.customer_ID FROM stm s JOIN train_labels l ON s.customer_ID = l.customer_ID),
r AS (SELECT customer_ID, row_number() OVER (ORDER BY customer_ID) - 1 AS i, count(*) OVER () AS n FROM c)
SELECT customer_ID, CASE WHEN i <= floor(0.7 * n) THEN 'train' ELSE 'validation' END AS split FROM r
"""


def shuffled(key: Column, seed: int = 42) -> Column:
    """Sorts keys in a random order that depends only on the keys and the seed."""
    return F.md5(F.concat(F.lit(str(seed)), key))


def random_split_of(customers: DataFrame, seed: int = 42, validation_share: float = 0.2) -> DataFrame:
    """Seeded split by the MD5 digest of seed text plus key: the first
    ceil(share * n) customers in digest order validate. Independent of
    partitioning."""
    keyed = customers.select(KEY, shuffled(F.col(KEY), seed).alias("_digest"))
    seq = sequence(keyed, [], [("_digest", True), (KEY, True)])
    cut = F.ceil(F.col("seq_n") * F.lit(validation_share))
    split = F.when(F.col("seq_rn") <= cut, "validation").otherwise("train")
    return seq.select(KEY, split.alias("split"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled customers."""
    return random_split_of(labelled_customers(spark, data_dir))


RANDOM_SPLIT_SQL = f"""
WITH {statements_cte('train_statements')},
c AS (SELECT DISTINCT s.customer_ID FROM stm s JOIN train_labels l ON s.customer_ID = l.customer_ID),
r AS (SELECT customer_ID, row_number() OVER (ORDER BY md5('42' || customer_ID), customer_ID) AS i,
             count(*) OVER () AS n FROM c)
SELECT customer_ID, CASE WHEN i <= ceil(0.2 * n) THEN 'validation' ELSE 'train' END AS split FROM r
"""
