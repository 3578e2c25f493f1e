"""Per-customer summary feature jobs.

Each job reads the raw statement files from ``data_dir``, cleans them, and
aggregates the long form by ``(customer_ID, column_name)``. Jobs that produce
a feature table write it in wide form (``<column>_<statistic>``, keyed by
``customer_ID``) to a fresh run folder and return the long form read back
from that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import divide
from ledgerlens.operators.customers import array_order, summarise_customers, summary_arrays, unpacked, widened
from ledgerlens.operators.history import per_customer, split_customers
from ledgerlens.operators.panel import select_family, to_long
from ledgerlens.operators.summaries import FROM_END, StatFn, from_wide, summarise
from ledgerlens.plans.common import labels, test_panel, train_panel
from ledgerlens.plans.sqlparts import NUMERIC_NOT_CAT12, in_list, long_all_cte, long_cte, statements_cte
from ledgerlens.schema import CAT11, CAT12, DATE, KEY, LABEL, MEASURES, SEQ, family_of
from ledgerlens.workspace import run_folder

EIGHT_STATS = ["mean", "std", "min", "max", "median", "skew", "last", "first"]


def _numeric(panel: DataFrame, categoricals=CAT12) -> list[str]:
    cats = set(categoricals)
    return [m for m in MEASURES if m in panel.columns and m not in cats]


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def numeric_summary_long(panel: DataFrame, stats: Sequence[str | StatFn] = EIGHT_STATS,
                         hot_threshold: int | None = None) -> DataFrame:
    """``(customer_ID, column_name, <stats>)`` for every numeric measure.
    ``stats`` mixes names of statistics with functions of the caller's own,
    which take the value and the order column and return an aggregate."""
    nums = _numeric(panel)

    def compute(ordered: DataFrame, bounded: bool) -> DataFrame:
        return summarise_customers(ordered, nums, {s: None for s in stats}, bounded=bounded)

    return per_customer(panel, compute, hot_threshold=hot_threshold)


def numeric_summary_table(panel: DataFrame, stats: list[str] = EIGHT_STATS) -> DataFrame:
    """Wide feature table: ``<column>_<stat>`` for every numeric measure."""
    nums = _numeric(panel)
    arrays = per_customer(panel, lambda ordered, bounded: summary_arrays(ordered, nums, stats, bounded=bounded))
    return widened(arrays, nums, [(m, s) for m in nums for s in stats])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight statistics of every numeric measure per customer, written once as
    the wide feature table keyed by customer."""
    panel = train_panel(spark, data_dir)
    features = _write_and_read(numeric_summary_table(panel), run_folder(spark, "numeric_summary") + "/features")
    return from_wide(features, KEY, _numeric(panel), EIGHT_STATS)


def custom_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named statistics beside two of the caller's own: the range of the
    values and the value on the second statement from the end (-127 for a
    customer with one statement)."""

    def range(value: Column, order: Column) -> Column:
        return F.max(value) - F.min(value)

    def last2(value: Column, order: Column) -> Column:
        return F.when(F.max(order) == 1, F.lit(-127.0)).otherwise(F.max(F.when(F.col(FROM_END) == 2, value)))

    return numeric_summary_long(train_panel(spark, data_dir), ["mean", "last", range, last2])


CUSTOM_SUMMARY_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)}
SELECT customer_ID, column_name, avg(value) AS mean,
       last(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL) AS last,
       max(value) - min(value) AS range,
       CASE WHEN count(*) = 1 THEN -127.0 ELSE list(value ORDER BY S_2, statement_id)[-2] END AS last2
FROM lng GROUP BY customer_ID, column_name
"""


NUMERIC_SUMMARY_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)},
mom AS (SELECT customer_ID, column_name, avg(value) AS mu FROM lng GROUP BY customer_ID, column_name)
SELECT l.customer_ID, l.column_name,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
       median(value) AS median,
       CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0
            ELSE sqrt(count(value) * (count(value) - 1)) / (count(value) - 2)
                 * (avg(power(value - mu, 3)) / power(avg(power(value - mu, 2)), 1.5)) END AS skew,
       last(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL) AS last,
       first(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL) AS first
FROM lng l JOIN mom m ON l.customer_ID = m.customer_ID AND l.column_name = m.column_name
GROUP BY l.customer_ID, l.column_name
"""


def _family_stats(measures: list[str]) -> dict[str, list[str]]:
    cat = [m for m in measures if m in CAT11]
    b_other = [m for m in measures if family_of(m) == "B_" and m not in CAT11]
    p_cols = [m for m in measures if family_of(m) == "P_" and m not in CAT11]
    rest = [m for m in measures if m not in CAT11 and family_of(m) not in ("B_", "P_")]
    return {
        "mean": p_cols + rest,
        "std": p_cols + rest,
        "min": p_cols + rest,
        "max": rest,
        "var": p_cols + rest,
        "median": p_cols + rest,
        "last": cat + b_other + p_cols + rest,
        "count": b_other + p_cols + rest,
        "nunique": cat + b_other,
    }


def family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics chosen by column family: balances get last, nunique and
    count; payments get moments, median and count but no max; categoricals
    get last and nunique; the rest get everything but nunique."""
    return family_summary_table(train_panel(spark, data_dir))


def family_summary_table(panel: DataFrame, hot_threshold: int | None = None) -> DataFrame:
    measures = [m for m in MEASURES if m in panel.columns]

    def compute(ordered: DataFrame, bounded: bool) -> DataFrame:
        return summarise_customers(ordered, measures, _family_stats(measures), text_last=True, bounded=bounded)

    out = per_customer(panel, compute, hot_threshold=hot_threshold)
    return out.select(
        KEY, "column_name", "mean", "std", "min", "max", "var", "median", "last",
        F.col("last_text"), F.col("count").cast("long"), F.col("nunique").cast("long"),
    )


_FAMILY = _family_stats(MEASURES)


def _only(stat: str, expr: str) -> str:
    return f"CASE WHEN column_name IN {in_list(_FAMILY[stat])} THEN {expr} END"


FAMILY_SUMMARY_SQL = f"""
WITH {statements_cte('train_statements')},
{long_all_cte()}
SELECT customer_ID, column_name,
       {_only('mean', 'avg(value)')} AS mean, {_only('std', 'stddev_samp(value)')} AS std,
       {_only('min', 'min(value)')} AS min, {_only('max', 'max(value)')} AS max,
       {_only('var', 'var_samp(value)')} AS var, {_only('median', 'median(value)')} AS median,
       {_only('last', 'last(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL)')} AS last,
       last(text_value ORDER BY S_2, statement_id) FILTER (WHERE text_value IS NOT NULL) AS last_text,
       {_only('count', 'count(value) + count(text_value)')} AS count,
       {_only('nunique', 'count(DISTINCT value) + count(DISTINCT text_value)')} AS nunique
FROM lng GROUP BY customer_ID, column_name
"""


def avg_min_max_table(panel: DataFrame, hot_threshold: int | None = None) -> DataFrame:
    """Ordinary customers are brought together before their statements turn
    into one row per measure, so whole statements are shuffled, not cells.
    Large customers are combined where their statements lie."""
    nums = _numeric(panel)

    def stats(part: DataFrame) -> DataFrame:
        return summarise(to_long(part, [KEY], nums), {"avg": None, "min": None, "max": None})

    ordinary, large = split_customers(panel, hot_threshold)
    out = stats(ordinary.repartition(KEY))
    return out if large is None else out.unionByName(stats(large))


def avg_min_max_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, minimum and maximum of every numeric measure per customer."""
    return avg_min_max_table(train_panel(spark, data_dir))


AVG_MIN_MAX_SUMMARY_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)}
SELECT customer_ID, column_name, avg(value) AS avg, min(value) AS min, max(value) AS max
FROM lng GROUP BY customer_ID, column_name
"""


def class_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, minimum and maximum per labelled customer, written as ten
    wide tables (five families by two classes) for side-by-side comparison."""
    panel = train_panel(spark, data_dir)
    nums = _numeric(panel)
    stats = avg_min_max_table(panel).join(labels(spark, data_dir), KEY)
    root = run_folder(spark, "class_family_summary")
    stats = _write_and_read(stats, root + "/long")
    for family in ["S_", "D_", "P_", "B_", "R_"]:
        cols = select_family(panel.select(*nums), [family]).columns
        for target in (0, 1):
            part = stats.where((F.col(LABEL) == target) & F.col("column_name").isin(cols))
            wide = part.groupBy(KEY).pivot("column_name", cols).agg(
                F.first("avg").alias("avg"), F.first("min").alias("min"), F.first("max").alias("max")
            )
            wide.write.mode("errorifexists").parquet(f"{root}/{family.rstrip('_')}_target{target}")
    return stats.select(KEY, F.col(LABEL).cast("int"), "column_name", "avg", "min", "max")


CLASS_FAMILY_SUMMARY_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)}
SELECT l.customer_ID, t.target, column_name, avg(value) AS avg, min(value) AS min, max(value) AS max
FROM lng l JOIN train_labels t ON l.customer_ID = t.customer_ID
GROUP BY l.customer_ID, t.target, column_name
"""


def summary_diff_table(panel: DataFrame) -> DataFrame:
    """Long summary + last-step difference table, in double precision."""
    measures = [m for m in MEASURES if m in panel.columns]
    nums = [m for m in measures if m not in CAT11]
    cats = [m for m in measures if m in CAT11]
    stats = {"mean": nums, "std": nums, "min": nums, "max": nums, "last": measures, "diff1": nums,
             "count": cats, "nunique": cats}

    def compute(ordered: DataFrame, bounded: bool) -> DataFrame:
        return summarise_customers(ordered, measures, stats, text_last=True, bounded=bounded)

    return per_customer(panel, compute)


def _single_precision(df: DataFrame, with_label: bool) -> DataFrame:
    cols = [KEY, "column_name"]
    if with_label:
        cols.append(F.col(LABEL).cast("int").alias(LABEL))
    cols += [F.col(s).cast("float").alias(s) for s in ["mean", "std", "min", "max", "last", "diff1"]]
    cols += ["last_text", F.col("count").cast("int").alias("count"), F.col("nunique").cast("int").alias("nunique")]
    return df.select(*cols)


def _summary_diff_sql(table: str, with_label: bool) -> str:
    nums = in_list([m for m in MEASURES if m not in CAT11])
    cats = in_list(CAT11)
    label_col = "any_value(t.target) AS target," if with_label else ""
    label_join = "JOIN train_labels t ON p.customer_ID = t.customer_ID" if with_label else ""
    return f"""
WITH {statements_cte(table)},
{long_all_cte()},
p AS (SELECT *, row_number() OVER (PARTITION BY customer_ID, column_name ORDER BY S_2 DESC, statement_id DESC) AS e
      FROM lng)
SELECT p.customer_ID, column_name, {label_col}
       CAST(CASE WHEN column_name IN {nums} THEN avg(value) END AS FLOAT) AS mean,
       CAST(CASE WHEN column_name IN {nums} THEN stddev_samp(value) END AS FLOAT) AS std,
       CAST(CASE WHEN column_name IN {nums} THEN min(value) END AS FLOAT) AS min,
       CAST(CASE WHEN column_name IN {nums} THEN max(value) END AS FLOAT) AS max,
       CAST(last(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL) AS FLOAT) AS last,
       CAST(CASE WHEN column_name IN {nums}
                 THEN max(value) FILTER (WHERE e = 1) - max(value) FILTER (WHERE e = 2) END AS FLOAT) AS diff1,
       last(text_value ORDER BY S_2, statement_id) FILTER (WHERE text_value IS NOT NULL) AS last_text,
       CAST(CASE WHEN column_name IN {cats} THEN count(value) + count(text_value) END AS INTEGER) AS count,
       CAST(CASE WHEN column_name IN {cats} THEN count(DISTINCT value) + count(DISTINCT text_value) END AS INTEGER)
           AS nunique
FROM p {label_join}
GROUP BY p.customer_ID, column_name
"""


SUMMARY_DIFF_TRAIN_SQL = _summary_diff_sql("train_statements", True)
SUMMARY_DIFF_TEST_SQL = _summary_diff_sql("test_statements", False)


def summary_diff_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training feature table: numeric and categorical summaries plus
    last-step differences, joined to the label (unlabelled customers drop)."""
    table = summary_diff_table(train_panel(spark, data_dir))
    out = _single_precision(table.join(labels(spark, data_dir), KEY, "inner"), True)
    return _write_and_read(out, run_folder(spark, "summary_diff_train") + "/features")


def summary_diff_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summaries for the test panel, without a label."""
    out = _single_precision(summary_diff_table(test_panel(spark, data_dir)), False)
    return _write_and_read(out, run_folder(spark, "summary_diff_test") + "/features")


def last_value_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last value against first, mean, max and min, per customer and numeric
    measure; a zero divisor gives signed infinity, 0 / 0 gives NULL."""
    s = numeric_summary_long(train_panel(spark, data_dir), ["last", "first", "mean", "max", "min"])
    last = F.col("last")
    return s.select(
        KEY, "column_name",
        divide(last, F.col("first")).alias("last_first_div"),
        (last - F.col("mean")).alias("last_mean_sub"),
        divide(last, F.col("mean")).alias("last_mean_div"),
        divide(last, F.col("max")).alias("last_max_div"),
        divide(last, F.col("min")).alias("last_min_div"),
    )


def _ratio_sql(num: str, den: str) -> str:
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL THEN NULL WHEN {den} = 0 AND {num} > 0 THEN 'Infinity'::DOUBLE "
            f"WHEN {den} = 0 AND {num} < 0 THEN '-Infinity'::DOUBLE WHEN {den} = 0 THEN NULL ELSE {num} / {den} END")


LAST_VALUE_RATIOS_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)},
s AS (SELECT customer_ID, column_name,
             last(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL) AS l,
             first(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL) AS f,
             avg(value) AS mu, max(value) AS mx, min(value) AS mn
      FROM lng GROUP BY customer_ID, column_name)
SELECT customer_ID, column_name, {_ratio_sql('l', 'f')} AS last_first_div, l - mu AS last_mean_sub,
       {_ratio_sql('l', 'mu')} AS last_mean_div, {_ratio_sql('l', 'mx')} AS last_max_div,
       {_ratio_sql('l', 'mn')} AS last_min_div
FROM s
"""


def latest_statement_table(panel: DataFrame) -> DataFrame:
    """Each customer's whole last statement in long form, NULLs kept. Every
    task keeps its last statement of a customer before any are shuffled."""
    newest_first = Window.partitionBy(KEY).orderBy(F.col(DATE).desc_nulls_last(), F.col(SEQ).desc_nulls_last())
    latest = panel.withColumn("_newest", F.row_number().over(newest_first)).where(F.col("_newest") == 1)
    return to_long(latest, [KEY, DATE, SEQ], [m for m in MEASURES if m in panel.columns])


def latest_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's latest statement (greatest date, then id), whole."""
    return latest_statement_table(train_panel(spark, data_dir))


LATEST_STATEMENT_SQL = f"""
WITH {statements_cte('train_statements')},
{long_all_cte()}
SELECT customer_ID, max(S_2) AS S_2, last(statement_id ORDER BY S_2, statement_id) AS statement_id, column_name,
       last(value ORDER BY S_2, statement_id) AS value, last(text_value ORDER BY S_2, statement_id) AS text_value
FROM lng GROUP BY customer_ID, column_name
"""


SNAPSHOT_STATS = ["value", "text_value", "mean", "std"]


def snapshot_arrays(panel: DataFrame, hot_threshold: int | None = None) -> tuple[DataFrame, list[str]]:
    """One row per customer: tenure, and arrays of the last statement's values,
    means and deviations; and the measures in the order of the arrays."""
    measures = [m for m in MEASURES if m in panel.columns]
    names = array_order(panel, measures)
    ends = ["first_day", "last_day"]

    def compute(ordered: DataFrame, bounded: bool) -> DataFrame:
        days = ordered.withColumn(DATE, F.unix_date(DATE))
        stats = ["last_row", "last_row_text", "mean", "std"]
        arrays = summary_arrays(days, [DATE, *measures], [*stats, "min", "max"], bounded=bounded)
        # the date comes first in every array
        return arrays.select(
            KEY, *[F.date_from_unix_date(F.get(s, F.lit(0)).cast("int")).alias(end) for s, end in zip(("min", "max"), ends)],
            *[F.slice(s, 2, len(names)).alias(name) for s, name in zip(stats, SNAPSHOT_STATS)],
        )

    arrays = per_customer(panel, compute, hot_threshold=hot_threshold)
    return arrays.select(
        KEY, F.datediff("last_day", "first_day").alias("S_2_period"), F.date_format("first_day", "MM").alias("S_2_start_month"), *SNAPSHOT_STATS
    ), names


def snapshot_rows(arrays: DataFrame, names: list[str]) -> DataFrame:
    """``snapshot_arrays`` with one row per customer and measure."""
    tenure = ["S_2_period", "S_2_start_month"]
    moments = [F.when(~F.col("column_name").isin(CAT11), F.col(s)).alias(s) for s in ("mean", "std")]
    return unpacked(arrays, names, SNAPSHOT_STATS, tenure).select(KEY, "column_name", "value", "text_value", *moments, *tenure)


def snapshot_table(panel: DataFrame, hot_threshold: int | None = None) -> DataFrame:
    """Last-statement values, mean and std of non-categorical measures, and
    tenure (days first to last statement, start month) on every row."""
    return snapshot_rows(*snapshot_arrays(panel, hot_threshold))


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer snapshot features in long form."""
    return snapshot_table(train_panel(spark, data_dir))


SNAPSHOT_FEATURES_SQL = f"""
WITH {statements_cte('train_statements')},
{long_all_cte()}
SELECT customer_ID, column_name,
       last(value ORDER BY S_2, statement_id) AS value, last(text_value ORDER BY S_2, statement_id) AS text_value,
       CASE WHEN column_name NOT IN {in_list(CAT11)} THEN avg(value) END AS mean,
       CASE WHEN column_name NOT IN {in_list(CAT11)} THEN stddev_samp(value) END AS std,
       CAST(datediff('day', min(S_2), max(S_2)) AS INTEGER) AS S_2_period,
       strftime(min(S_2), '%m') AS S_2_start_month
FROM lng GROUP BY customer_ID, column_name
"""


def lifetime_table(panel: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    new_customer = (n == 1) & (F.max("B_3").isNull() | F.max("D_104").isNull())
    return panel.groupBy(KEY).agg(
        F.max(DATE).alias(DATE),
        F.when(new_customer, F.lit(0.5)).otherwise(n.cast("double")).alias("LT"),
    )


def lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last statement date and lifetime; a one-statement customer missing
    ``B_3`` or ``D_104`` is new (0.5)."""
    return lifetime_table(train_panel(spark, data_dir))


LIFETIME_SQL = f"""
WITH {statements_cte('train_statements')}
SELECT customer_ID, max(S_2) AS S_2,
       CASE WHEN count(*) = 1 AND (max(B_3) IS NULL OR max(D_104) IS NULL) THEN 0.5 ELSE CAST(count(*) AS DOUBLE) END AS LT
FROM stm GROUP BY customer_ID
"""
