"""Customer features as they stood in the past."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import last_non_null
from ledgerlens.operators.customers import CELLS, packed, unpacked, whole_customers, widened
from ledgerlens.operators.history import per_customer
from ledgerlens.operators.panel import ORD, to_long
from ledgerlens.operators.summaries import from_wide
from ledgerlens.plans.common import raw_train, train_panel
from ledgerlens.plans.sqlparts import NUMERIC_NOT_CAT12, long_cte, statements_cte
from ledgerlens.schema import CAT12, DATE, KEY, MEASURES
from ledgerlens.sources.statements import valid_date_rows
from ledgerlens.workspace import run_folder


STATISTICS = ["mean", "std", "min", "max", "last"]


def _running(values: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Statistics of each customer's statements up to and including each one,
    by customer, statement and measure, and which are known. Squares are taken
    around the first value, which later statements never move."""
    present = ~np.isnan(values)
    n = present.cumsum(axis=1)
    first = np.take_along_axis(values, present.argmax(axis=1)[:, None], axis=1)
    off = np.where(present, values - first, 0.0)
    squares = (off**2).cumsum(axis=1) - off.cumsum(axis=1) ** 2 / n
    latest = np.maximum.accumulate(np.where(present, np.arange(values.shape[1])[:, None], 0), axis=1)
    return {
        "mean": (np.where(present, values, 0.0).cumsum(axis=1) / n, n > 0),
        "std": (np.sqrt(np.maximum(squares, 0.0) / (n - 1)), n > 1),
        "min": (np.minimum.accumulate(np.where(present, values, np.inf), axis=1), n > 0),
        "max": (np.maximum.accumulate(np.where(present, values, -np.inf), axis=1), n > 0),
        "last": (np.take_along_axis(values, latest, axis=1), n > 0),
    }


def _month_ends(table: pa.Table, width: int) -> Iterator[pa.RecordBatch]:
    """One row per customer and month with statements, for whole customers in statement order."""
    values = pa.concat_arrays([c.flatten() for c in table.column(3).chunks]).to_numpy(zero_copy_only=False).reshape(-1, width)
    position, month = table.column(1).to_numpy(), table.column(2).to_numpy()
    begins = np.flatnonzero(position == 1)
    lengths = np.diff(begins, append=len(values))
    for length in np.unique(lengths):
        same = begins[lengths == length]
        step = max(1, CELLS // (length * width))
        for i in range(0, len(same), step):
            rows = same[i : i + step, None] + np.arange(length)
            months = month[rows]
            ends = np.append(months[:, 1:] != months[:, :-1], np.ones((len(rows), 1), dtype=bool), axis=1)
            following = np.append(months[:, 1:], np.zeros((len(rows), 1), dtype=months.dtype), axis=1)
            with np.errstate(all="ignore"):
                found = _running(values[rows])
            offsets = pa.array(np.arange(ends.sum() + 1, dtype="int32") * width)
            yield pa.RecordBatch.from_arrays([
                table.column(0).take(pa.array(rows[ends])).combine_chunks(), pa.array(months[ends]),
                pa.array(following[ends], mask=following[ends] == 0), pa.array(position[rows][ends]),
                *[pa.ListArray.from_arrays(offsets, pa.array(v[ends].ravel(), mask=~known[ends].ravel())) for v, known in found.values()],
            ], names=[KEY, "month", "following", "statement_count", *found])


def _by_statement(ordered: DataFrame, measures: list[str]) -> DataFrame:
    """``(customer_ID, month, following, statement_count, <arrays>)`` for customers that fit a task."""
    width = len(measures)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_customers(b for b in batches if b.num_rows):
            yield from _month_ends(table, width)

    numbers = F.array(*[F.col(f"`{m}`").cast("double") for m in measures])
    rows = ordered.select(KEY, ORD, (F.year(DATE) * 12 + F.month(DATE) - 1).alias("month"), numbers.alias("numbers"))
    kinds = ", ".join(f"{s} array<double>" for s in STATISTICS)
    return rows.mapInArrow(compute, f"{KEY} string, month int, following int, statement_count long, {kinds}")


def _by_month(ordered: DataFrame, measures: list[str]) -> DataFrame:
    """The same for customers of any size: a month's statements are reduced to
    sums first, and the running totals add up months, not statements. Squares
    are taken around the mean of the first month with a value."""
    history = Window.partitionBy(KEY, "column_name").orderBy("month")
    n, total = F.sum("n").over(history), F.sum("total").over(history)
    value = F.col("value")
    dated = ordered.withColumn("month", F.year(DATE) * 12 + F.month(DATE) - 1)
    months = to_long(dated, [KEY, ORD, "month"], measures).groupBy(KEY, "column_name", "month").agg(
        F.count(F.lit(1)).alias("statements"), F.count(value).alias("n"), F.sum(value).alias("total"),
        F.avg(value).alias("centre"), (F.var_pop(value) * F.count(value)).alias("squares"),
        F.min(value).alias("min"), F.max(value).alias("max"), last_non_null(value, F.col(ORD)).alias("last"),
    )
    months = months.withColumn("off", F.col("centre") - F.first("centre", ignorenulls=True).over(history))
    shift = F.sum(F.col("n") * F.col("off")).over(history)
    squares = F.sum(F.col("squares") + F.col("n") * F.col("off") * F.col("off")).over(history) - shift * shift / n
    rows = months.select(
        KEY, "column_name", "month", F.lead("month").over(history).alias("following"),
        F.sum("statements").over(history).alias("statement_count"),
        F.when(n > 0, total / n).alias("mean"),
        F.when(n > 1, F.sqrt(F.greatest(squares, F.lit(0.0)) / (n - 1))).alias("std"),
        F.min("min").over(history).alias("min"), F.max("max").over(history).alias("max"),
        F.last("last", ignorenulls=True).over(history).alias("last"),
    )
    return packed(rows, measures, STATISTICS, ["month", "following", "statement_count"])


def monthly_arrays(panel: DataFrame, latest: date | None, hot_threshold: int | None = None) -> tuple[DataFrame, list[str]]:
    """One row per customer and month end, from a customer's first month to
    that of ``latest``, with an array for each statistic over the statements up
    to then; and the measures in the order of the arrays."""
    measures = [m for m in MEASURES if m in panel.columns and m not in CAT12]

    def compute(ordered: DataFrame, bounded: bool) -> DataFrame:
        return (_by_statement if bounded else _by_month)(ordered, measures)

    end = latest.year * 12 + latest.month if latest else None
    # a month without statements repeats the one before
    months = F.sequence(F.col("month"), F.coalesce("following", F.lit(end).cast("int")) - 1)
    rows = per_customer(panel, compute, hot_threshold=hot_threshold).withColumn("month", F.explode(months))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return rows.select(KEY, F.last_day(first_day).alias("month_end"), "statement_count", *STATISTICS), measures


COLUMNS = [KEY, "month_end", "column_name", "statement_count", *STATISTICS]


def features_by_month(panel: DataFrame, latest: date | None, hot_threshold: int | None = None) -> DataFrame:
    """``monthly_arrays`` with one row per measure."""
    arrays, measures = monthly_arrays(panel, latest, hot_threshold)
    return unpacked(arrays, measures, STATISTICS, ["month_end", "statement_count"]).select(COLUMNS)


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training customers' features at every month end, stored as one row per
    customer in one folder a month, so that a back-test reads only the months
    it asks for."""
    latest = valid_date_rows(raw_train(spark, data_dir)).agg(F.max(DATE)).first()[0]
    arrays, measures = monthly_arrays(train_panel(spark, data_dir), latest)
    wide = widened(arrays, measures, [(m, s) for m in measures for s in STATISTICS], ["month_end", "statement_count"])
    path = run_folder(spark, "feature_history") + "/features"
    wide.write.mode("errorifexists").partitionBy("month_end").parquet(path)
    stored = spark.read.schema(wide.schema).parquet(path)
    return from_wide(stored, KEY, measures, STATISTICS, ["month_end", "statement_count"]).select(COLUMNS)


FEATURE_HISTORY_SQL = f"""
WITH {statements_cte('train_statements')},
{long_cte(NUMERIC_NOT_CAT12)},
ends AS (SELECT customer_ID, last_day(unnest(generate_series(
             date_trunc('month', min(S_2)), (SELECT max(S_2) FROM stm), INTERVAL 1 MONTH))) AS month_end
         FROM stm GROUP BY customer_ID)
SELECT e.customer_ID, month_end, column_name, count(*) AS statement_count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
       last(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL) AS last
FROM ends e JOIN lng l ON l.customer_ID = e.customer_ID AND l.S_2 <= month_end
GROUP BY e.customer_ID, month_end, column_name
"""
