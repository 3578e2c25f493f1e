"""Ingest, data-quality and storage jobs over the raw statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import parse_iso_date
from ledgerlens.operators.panel import to_long
from ledgerlens.plans.common import labels, raw_test, raw_train, train_panel
from ledgerlens.plans.sqlparts import long_all_cte, statements_cte
from ledgerlens.schema import CAT12, DATE, KEY, LABEL, MEASURES, SEQ, measure_type
from ledgerlens.sources.feather import export_feather
from ledgerlens.sources.statements import clean_statements, ingest
from ledgerlens.workspace import run_folder


def panel_long(panel: DataFrame) -> DataFrame:
    """Clean panel in long form: one row per statement and measure."""
    measures = [m for m in MEASURES if m in panel.columns]
    return to_long(panel, [SEQ, KEY, DATE], measures)


def _ingest(raw: DataFrame, job: str) -> DataFrame:
    root = run_folder(raw.sparkSession, job)
    result = ingest(raw, root + "/panel", root + "/quarantine")
    return panel_long(result.panel)


def ingest_train_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the training statements; returns the panel in long form."""
    return _ingest(raw_train(spark, data_dir), "ingest_train_statements")


def ingest_test_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the test statements; returns the panel in long form."""
    return _ingest(raw_test(spark, data_dir), "ingest_test_statements")


def panel_long_sql(table: str) -> str:
    """DuckDB statement of the clean panel of ``table`` in long form."""
    return f"""
WITH {statements_cte(table)},
{long_all_cte()}
SELECT statement_id, customer_ID, S_2, column_name, value, text_value FROM lng
"""


INGEST_TRAIN_STATEMENTS_SQL = panel_long_sql("train_statements")
INGEST_TEST_STATEMENTS_SQL = panel_long_sql("test_statements")


def _quality_checks(raw: DataFrame, table_name: str) -> DataFrame:
    date_ok = parse_iso_date(F.col(DATE))
    floats = [f.name for f in raw.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    nan_cells = sum((F.isnan(F.col(c)).cast("long") for c in floats), F.lit(0).cast("long"))
    row = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(DATE).isNull()).alias("null_date"),
        F.count_if(F.col(DATE).isNotNull() & date_ok.isNull()).alias("malformed_date"),
        (F.count(F.lit(1)) - F.count_distinct(F.col(SEQ))).alias("repeated_rows"),
        (
            F.count_distinct(F.when(date_ok.isNotNull(), F.col(SEQ)))
            - F.count_distinct(F.when(date_ok.isNotNull(), F.struct(F.col(KEY), date_ok)))
        ).alias("restated_statements"),
        F.count_if(F.col(KEY).rlike("[A-Z]")).alias("upper_case_keys"),
        F.sum(nan_cells).alias("nan_cells"),
        F.count_distinct(F.col(KEY)).alias("customers"),
    )
    checks = ["total_rows", "null_date", "malformed_date", "repeated_rows", "restated_statements",
              "upper_case_keys", "nan_cells", "customers"]
    return row.select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("row_count"))
            for c in checks
        ])),
    )


def statement_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the raw tables' data-quality problems, one row per check."""
    return _quality_checks(raw_train(spark, data_dir), "train_statements").unionByName(
        _quality_checks(raw_test(spark, data_dir), "test_statements")
    )


def _quality_sql(table: str) -> str:
    floats = [m for m in MEASURES if isinstance(measure_type(m), T.FloatType)]
    nan = " + ".join(f"count(*) FILTER (WHERE isnan({m}))" for m in floats)
    valid = "(regexp_full_match(S_2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(S_2, '%Y-%m-%d') IS NOT NULL)"
    checks = "total_rows, null_date, malformed_date, repeated_rows, restated_statements, upper_case_keys, nan_cells, customers"
    return f"""
SELECT '{table}' AS table_name, check_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE S_2 IS NULL) AS null_date,
         count(*) FILTER (WHERE S_2 IS NOT NULL AND NOT coalesce({valid}, false)) AS malformed_date,
         count(*) - count(DISTINCT statement_id) AS repeated_rows,
         count(DISTINCT statement_id) FILTER (WHERE {valid})
           - count(DISTINCT customer_ID || '|' || S_2) FILTER (WHERE {valid}) AS restated_statements,
         count(*) FILTER (WHERE regexp_matches(customer_ID, '[A-Z]')) AS upper_case_keys,
         {nan} AS nan_cells,
         count(DISTINCT customer_ID) AS customers
  FROM {table}
) UNPIVOT (row_count FOR check_name IN ({checks}))
"""


STATEMENT_QUALITY_REPORT_SQL = _quality_sql("train_statements") + " UNION ALL " + _quality_sql("test_statements")


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-date pairs carried by several statement ids, and the id kept."""
    panel = train_panel(spark, data_dir)
    return (
        panel.groupBy(KEY, DATE)
        .agg(F.count(F.lit(1)).alias("statement_count"), F.max(SEQ).alias("kept_statement_id"))
        .where(F.col("statement_count") >= 2)
    )


RESTATEMENT_REPORT_SQL = f"""
WITH {statements_cte('train_statements')}
SELECT customer_ID, S_2, count(*) AS statement_count, max(statement_id) AS kept_statement_id
FROM stm GROUP BY customer_ID, S_2 HAVING count(*) >= 2
"""


def export_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean panel as Arrow IPC files, one per partition; return
    the manifest of files and row counts."""
    panel = clean_statements(raw_train(spark, data_dir))
    return export_feather(panel, run_folder(spark, "export_feature_files") + "/files")


def _pay_idx(date: F.Column, origin_year: int = 2017, origin_month: int = 3) -> F.Column:
    return (F.year(date) * 12 + F.month(date) - (origin_year * 12 + origin_month)).cast("int")


def split_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel as numeric, categorical and date-plus-label tables
    keyed by statement; returns the date-label table."""
    panel = train_panel(spark, data_dir)
    root = run_folder(spark, "split_by_role")
    keys = [KEY, DATE, SEQ]
    measures = [m for m in MEASURES if m in panel.columns]
    panel.select(*keys, *[m for m in measures if m not in CAT12]).write.parquet(root + "/numeric")
    panel.select(*keys, *[m for m in measures if m in CAT12]).write.parquet(root + "/categorical")
    date_label = panel.select(*keys, _pay_idx(F.col(DATE)).alias("pay_idx")).join(
        labels(spark, data_dir), KEY, "left"
    ).select(KEY, DATE, SEQ, "pay_idx", F.col(LABEL).cast("int").alias(LABEL))
    date_label.write.parquet(root + "/date_label")
    return spark.read.parquet(root + "/date_label")


SPLIT_BY_ROLE_SQL = f"""
WITH {statements_cte('train_statements')}
SELECT s.customer_ID, S_2, statement_id,
       CAST(year(S_2) * 12 + month(S_2) - (2017 * 12 + 3) AS INTEGER) AS pay_idx, l.target
FROM stm s LEFT JOIN train_labels l ON s.customer_ID = l.customer_ID
"""
