"""Structured Streaming jobs over statement files arriving in a folder.

* ``ingest_stream``: validate dates, drop repeats of ``statement_id`` across
  batches (streaming deduplication state), and append the clean panel and
  the quarantine to two file sinks. File sinks commit through their
  ``_spark_metadata`` log, so a stop and restart from the checkpoint loses
  and doubles nothing.
* ``latest_statement_stream``: a streaming aggregation keeps, per customer,
  the greatest ``(S_2, statement_id, row)``; a late older statement never
  wins.
* ``feature_refresh_stream``: incrementally mergeable per-customer features
  (count, first and last date, mean and last non-null ``P_2``, maxima of
  ``B_11`` and ``D_39``) kept in the state store.

The last two emit only the customers that a batch changed and merge them by
key into a table of the feature store, which holds one row per customer after
every batch. A batch carries its customers' whole rows, so merging a replayed
batch again changes nothing. A merge rewrites only the parts of the table that
hold a changed customer. By default one batch takes all files that wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import nan_to_null, parse_iso_date
from ledgerlens.schema import DATE, KEY, MEASURES, SEQ, statements_schema
from ledgerlens.sources.store import merge_into

LATEST = "latest_statement"
FEATURES = "statement_features"


def statement_source(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(statements_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def clean_rows(raw: DataFrame) -> DataFrame:
    floats = {f.name for f in raw.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    typed = raw.withColumn(DATE, parse_iso_date(F.col(DATE))).where(F.col(DATE).isNotNull())
    return typed.select(*[nan_to_null(F.col(c)).alias(c) if c in floats else F.col(c) for c in raw.columns])


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(
    spark: SparkSession, source_dir: str, panel_path: str, quarantine_path: str, checkpoint_root: str,
    *, files_per_batch: int | None = 1,
) -> None:
    """Process every file now in ``source_dir`` that earlier runs have not
    processed, then stop (``availableNow``)."""
    raw = statement_source(spark, source_dir, files_per_batch)
    panel = clean_rows(raw).dropDuplicates([SEQ])
    quarantine = raw.where(parse_iso_date(F.col(DATE)).isNull())
    q1 = (panel.writeStream.format("parquet").option("path", panel_path)
          .option("checkpointLocation", checkpoint_root + "/panel").trigger(availableNow=True).start())
    q2 = (quarantine.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", checkpoint_root + "/quarantine").trigger(availableNow=True).start())
    run_to_end(q1)
    run_to_end(q2)


def _merge_stream(changes: DataFrame, root: str, table: str, checkpoint: str) -> None:
    def merge(changed: DataFrame, batch_id: int) -> None:
        merge_into(changed.sparkSession, root, table, changed)

    run_to_end(changes.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_statement_stream(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, *, files_per_batch: int | None = None,
) -> None:
    """Keep each customer's latest statement (greatest date, then id) in the
    table ``LATEST`` of the store at ``root``."""
    clean = clean_rows(statement_source(spark, source_dir, files_per_batch))
    measures = [m for m in MEASURES if m in clean.columns]
    latest = clean.groupBy(KEY).agg(F.max(F.struct(DATE, SEQ, *measures)).alias("row")).select(KEY, "row.*")
    _merge_stream(latest, root, LATEST, checkpoint)


def feature_refresh_stream(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, *, files_per_batch: int | None = None,
) -> None:
    """Keep per-customer features current in the table ``FEATURES`` of the
    store at ``root``."""
    clean = clean_rows(statement_source(spark, source_dir, files_per_batch)).dropDuplicates([SEQ])
    p2 = F.col("P_2")
    last_p2 = F.max(F.when(p2.isNotNull(), F.struct(F.col(DATE), F.col(SEQ), p2.alias("v"))))
    features = clean.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("S_2_count"),
        F.min(DATE).alias("S_2_first"),
        F.max(DATE).alias("S_2_last"),
        F.avg(p2.cast("double")).alias("P_2_mean"),
        last_p2.getField("v").alias("P_2_last"),
        F.max("B_11").alias("B_11_max"),
        F.max("D_39").alias("D_39_max"),
    )
    _merge_stream(features, root, FEATURES, checkpoint)


def feature_refresh_sql(table: str = "train_statements") -> str:
    """DuckDB statement of the same features computed over a whole table."""
    from ledgerlens.plans.sqlparts import statements_cte

    return f"""
WITH {statements_cte(table)}
SELECT customer_ID, count(*) AS S_2_count, min(S_2) AS S_2_first, max(S_2) AS S_2_last, avg(P_2) AS P_2_mean,
       last(P_2 ORDER BY S_2, statement_id) FILTER (WHERE P_2 IS NOT NULL) AS P_2_last,
       max(B_11) AS B_11_max, max(D_39) AS D_39_max
FROM stm GROUP BY customer_ID
"""


FEATURE_REFRESH_SQL = feature_refresh_sql()
