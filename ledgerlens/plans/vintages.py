"""Customers followed from the month they started."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_label, month_number
from ledgerlens.plans.common import labels, raw_train
from ledgerlens.plans.sqlparts import statements_cte
from ledgerlens.schema import DATE, KEY, LABEL
from ledgerlens.sources.statements import valid_date_rows


def vintages(statements: DataFrame, lab: DataFrame) -> DataFrame:
    """Per start month and month since then, the customers still with a
    statement and those of them who defaulted. A customer becomes one row with
    the months it has statements in, so its repeated and restated statements
    change nothing."""
    month = F.trunc(DATE, "month")
    histories = statements.groupBy(KEY).agg(F.min(month).alias("start"), F.collect_set(month).alias("months")).join(lab, KEY)
    seen = histories.select("start", LABEL, F.explode("months").alias("month"))
    active = seen.groupBy("start", (month_number(F.col("month")) - month_number(F.col("start"))).alias("months_since_start")).agg(
        F.count(F.lit(1)).alias("active"), F.sum(LABEL).cast("long").alias("positives"), F.max("month").alias("month"),
    )
    # From here on there is one row per pair of calendar months.
    started = active.where("months_since_start = 0").select("start", F.col("active").alias("customers"))
    grid = started.join(F.broadcast(active.agg(F.max("month").alias("latest"))), F.lit(True)).select(
        "start", "customers", F.explode(F.sequence(F.lit(0), month_number(F.col("latest")) - month_number(F.col("start")))).alias("months_since_start")
    )
    return grid.join(active, ["start", "months_since_start"], "left").select(
        month_label(F.col("start")).alias("start_month"), "months_since_start", "customers",
        F.coalesce("active", F.lit(0)).alias("active"), F.coalesce("positives", F.lit(0)).alias("positives"),
        F.try_divide("positives", "active").alias("default_rate"),
    )


def vintage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many labelled customers of each start month still get statements in later months, and how many of those default."""
    return vintages(valid_date_rows(raw_train(spark, data_dir)), labels(spark, data_dir))


VINTAGE_REPORT_SQL = f"""
WITH {statements_cte('train_statements')},
m AS (SELECT DISTINCT s.customer_ID, date_trunc('month', S_2) AS month, target
      FROM stm s JOIN train_labels l ON s.customer_ID = l.customer_ID),
c AS (SELECT customer_ID, min(month) AS start FROM m GROUP BY customer_ID),
g AS (SELECT start, customers, unnest(range(datediff('month', start, (SELECT max(month) FROM m)) + 1)) AS k
      FROM (SELECT start, count(*) AS customers FROM c GROUP BY start)),
a AS (SELECT start, datediff('month', start, month) AS k, count(*) AS active, sum(target) AS positives
      FROM m JOIN c USING (customer_ID) GROUP BY ALL)
SELECT year(start) || '_' || month(start) AS start_month, CAST(k AS INT) AS months_since_start, customers,
       coalesce(active, 0) AS active, coalesce(positives, 0) AS positives, positives / active AS default_rate
FROM g LEFT JOIN a USING (start, k)
"""
