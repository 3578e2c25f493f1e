"""Finding groups too large for one task.

A group is hot when it holds more rows than a task should: more than
``threshold`` rows, by default the larger of ``MIN_HOT_ROWS`` and the
average number of rows per shuffle partition. Operators send ordinary
groups through Spark's built-in window and aggregate functions, which keep
a whole group in one task, and send hot groups through the range-partitioned
sequence operator, which spreads them over many tasks.

The row counts come from one partially aggregated pass; only the number of
hot groups and the total row count reach the driver. The hot keys stay a
DataFrame and are broadcast only below ``BROADCAST_HOT_KEYS`` keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.workspace import cut_lineage

MIN_HOT_ROWS = 100_000
BROADCAST_HOT_KEYS = 10_000


def hot_groups(df: DataFrame, group_cols: Sequence[str], threshold: int | None = None,
               counts: DataFrame | None = None) -> DataFrame | None:
    """Keys of the hot groups, or None when there are none.

    One pass finds the total and the largest group; a second pass counts
    the hot keys only when the largest group is hot. ``counts`` may give
    the rows per group (``group_cols`` and ``_rows``) when the caller has
    them already, for instance in a written table."""
    group_cols = list(group_cols)
    if counts is None:
        counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    for c in group_cols:
        counts = counts.where(F.col(c).isNotNull())
    total, largest = counts.agg(F.sum("_rows"), F.max("_rows")).first()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if threshold is None:
        threshold = max(MIN_HOT_ROWS, (total or 0) // max(parts, 1))
    if largest is None or largest <= threshold:
        return None
    # Stored, so that its users don't count the groups again.
    keys = cut_lineage(counts.where(F.col("_rows") > threshold).select(*group_cols))
    return F.broadcast(keys) if keys.count() <= BROADCAST_HOT_KEYS else keys
