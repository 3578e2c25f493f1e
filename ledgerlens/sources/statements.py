"""Reading and cleaning raw statement files.

The raw files carry dirt by design: dates as text (some null or malformed),
exact repeats of a row, NaN where a value is missing, and restated statements
(same customer and date under a new ``statement_id``). ``clean_statements``
turns them into a panel every operator can rely on:

* ``S_2`` is a real ``DateType``; rows whose text is not a calendar date
  written ``YYYY-MM-DD`` are split off as quarantine;
* each ``statement_id`` appears once (repeats are identical copies);
* NaN is NULL;
* restated statements are all kept (ordering by date, then ``statement_id``
  decides which one is latest).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import nan_to_null, parse_iso_date
from ledgerlens.schema import DATE, KEY, LABELS_SCHEMA, SCORES_SCHEMA, SEQ, statements_schema


def read_statements(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Raw statement rows with the declared schema (no inference)."""
    return spark.read.schema(schema or statements_schema()).parquet(path)


# CSV conventions of deliveries: a header row, values kept exactly (no
# whitespace trimming), empty field for NULL, quoted empty text for ''.
_CSV_FORMAT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}
CSV_WRITE = {**_CSV_FORMAT, "nullValue": "", "emptyValue": '""'}
# The reader turns an empty field into ``nullValue`` before it compares fields
# with it, so that must be a text that no quoted field holds.
CSV_READ = {**_CSV_FORMAT, "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST"}


def read_statements_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Raw statement rows from CSV files with a header, parsed with the
    declared schema (no inference); a row that does not parse fails the job."""
    return spark.read.schema(schema or statements_schema()).options(**CSV_READ).csv(path)


def write_statements_csv(df: DataFrame, path: str) -> None:
    """Statement rows as CSV files that ``read_statements_csv`` reads back
    unchanged."""
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).parquet(path)


def _float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]


def valid_date_rows(raw: DataFrame) -> DataFrame:
    """Rows with a real ``YYYY-MM-DD`` date, ``S_2`` typed as a date."""
    return raw.withColumn(DATE, parse_iso_date(F.col(DATE))).where(F.col(DATE).isNotNull())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows with a null or malformed date, values as delivered."""
    return raw.where(parse_iso_date(F.col(DATE)).isNull())


def clean_statements(raw: DataFrame) -> DataFrame:
    """The clean panel: valid dates, one row per ``statement_id``, NaN as NULL.

    The repeat removal shuffles on ``statement_id``, a uniform key whose
    groups are only the copies of one row, so a customer with a huge
    history does not land on one task.
    """
    floats = set(_float_columns(raw))
    typed = valid_date_rows(raw)
    # Copies of a statement share its id; a window over the id keeps the one
    # without another before it. Unlike a filter on row numbers, this sorts no
    # whole rows before they are shuffled, where a task may read a large file.
    copies = Window.partitionBy(SEQ).orderBy(SEQ)
    once = typed.withColumn("_earlier", F.lag(F.lit(True)).over(copies)).where(F.col("_earlier").isNull())
    return once.select(
        *[nan_to_null(F.col(c)).alias(c) if c in floats else F.col(c) for c in raw.columns]
    )


@dataclass
class IngestResult:
    panel: DataFrame
    quarantine: DataFrame


def ingest(raw: DataFrame, panel_path: str, quarantine_path: str) -> IngestResult:
    """Write the clean panel and the quarantine table; return both as read back.

    Law: raw rows = panel rows + quarantined rows + removed repeats.
    """
    clean_statements(raw).write.mode("errorifexists").parquet(panel_path)
    quarantine_rows(raw).write.mode("errorifexists").parquet(quarantine_path)
    spark = raw.sparkSession
    return IngestResult(spark.read.parquet(panel_path), spark.read.parquet(quarantine_path))


def load_panel(spark: SparkSession, path: str) -> DataFrame:
    """Clean panel straight from a raw statement file."""
    return clean_statements(read_statements(spark, path))
