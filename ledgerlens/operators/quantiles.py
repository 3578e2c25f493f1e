"""Exact interpolated quantiles of groups of any size.

The quantile at fraction f is the value at 0-based position f * (n - 1) of
the group's sorted values, interpolating linearly between neighbours.

Ordinary groups are numbered by a window partitioned by group and ordered
by value (a sort inside each task, no aggregation buffer of values), and
only the rows at the needed positions reach the final aggregate; a group
below the hot threshold (see ``operators.hot``) fits one task.

Large groups (a month, a whole column, a customer with a huge history) are
not sorted. Their values are counted in equal bins between the least and the
greatest, and the bins that hold a needed position are split into bins again,
until they are small enough to count value by value. Every pass is a
partially aggregated count, so what is shuffled depends on the number of
groups and bins, not on the number of values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.hot import MIN_HOT_ROWS, hot_groups
from ledgerlens.workspace import cut_lineage, run_folder


BINS = 256


def _positions(n: Column, fractions: Mapping[str, float]) -> dict[str, Column]:
    return {name: (n - 1).cast("double") * F.lit(float(f)) for name, f in fractions.items()}


def _holds(position: Column) -> Column:
    """Whether a range of sorted values reaches a 0-based position."""
    return (F.col("_before") <= position) & (position < F.col("_before") + F.col("_rows"))


def _split(values: DataFrame, ranges: DataFrame, group_cols: list[str], small: int) -> DataFrame:
    """The bins of every range, with the number of the group's values before
    each. In a range of at most ``small`` values, every value is a bin."""
    v, low, high = F.col("_v"), F.col("_min"), F.col("_max")
    # Both ends get a bin of their own, so every split makes headway.
    number = F.when(v == low, -1).when(v == high, BINS).otherwise(
        F.least(F.floor((v - low) / (high - low) * BINS), F.lit(BINS - 1)))
    number = F.when(F.col("_of_rows") <= small, v).otherwise(number.cast("double"))
    of_range = [*group_cols, "_n", "_before"]
    bins = (values.join(ranges.withColumnRenamed("_rows", "_of_rows"), group_cols).where(v.between(low, high))
            .groupBy(*of_range, number.alias("_bin"))
            .agg(F.count(F.lit(1)).alias("_rows"), F.min("_v").alias("_min"), F.max("_v").alias("_max")))
    earlier = Window.partitionBy(*of_range).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_before") + F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    return bins.select(*group_cols, "_n", before.alias("_before"), "_rows", "_min", "_max")


def quantiles_of_large_groups(
    df: DataFrame, group_cols: Sequence[str], value: str, fractions: Mapping[str, float],
    extremes: DataFrame | None = None, small: int = MIN_HOT_ROWS,
) -> DataFrame:
    """``exact_quantiles`` without sorting. ``df`` is read several times, so
    it should be a stored table or close to one. ``extremes`` may give the
    non-null values per group (``_rows``), their ``min`` and ``max``."""
    groups = list(group_cols)
    values = df.select(*groups, F.col(value).cast("double").alias("_v"))
    if extremes is None:
        extremes = values.groupBy(*groups).agg(
            F.count("_v").alias("_rows"), F.min("_v").alias("min"), F.max("_v").alias("max"))
    ranges = extremes.where("_rows > 0").select(
        *groups, F.col("_rows").alias("_n"), F.lit(0).cast("long").alias("_before"), "_rows",
        F.col("min").cast("double").alias("_min"), F.col("max").cast("double").alias("_max"))
    positions = _positions(F.col("_n"), fractions)
    needed = reduce(Column.__or__, [_holds(end(p)) for p in positions.values() for end in (F.floor, F.ceil)])

    # Written tables have a known size, by which Spark picks the join.
    folder = run_folder(df.sparkSession, "quantiles")
    single = []
    while True:
        path = f"{folder}/{len(single)}"
        ranges.where(needed).write.parquet(path)
        ranges = df.sparkSession.read.parquet(path)
        single.append(ranges.where("_min = _max"))
        wide = ranges.where("_min < _max")
        if wide.isEmpty():
            break
        ranges = _split(values, wide, groups, small)

    aggs = []
    for name, position in positions.items():
        low = F.max(F.when(_holds(F.floor(position)), F.col("_min")))
        high = F.max(F.when(_holds(F.ceil(position)), F.col("_min")))
        aggs.append((low + (high - low) * F.max(position - F.floor(position))).alias(name))
    return reduce(DataFrame.unionByName, single).groupBy(*groups).agg(*aggs)


def _by_window(narrow: DataFrame, group_cols: list[str], fractions: Mapping[str, float]) -> DataFrame:
    ordered = Window.partitionBy(*group_cols).orderBy("_v")
    whole = Window.partitionBy(*group_cols)
    numbered = narrow.withColumns({
        "_rn": F.row_number().over(ordered),
        "_n": F.count(F.lit(1)).over(whole),
    })
    rn, n = F.col("_rn"), F.col("_n")
    positions = _positions(n, fractions)
    needed = F.lit(False)
    for pos in positions.values():
        needed = needed | (rn == F.floor(pos) + 1) | (rn == F.ceil(pos) + 1)
    aggs = []
    for name, pos in positions.items():
        lo_v = F.max(F.when(rn == F.floor(pos) + 1, F.col("_v")))
        hi_v = F.max(F.when(rn == F.ceil(pos) + 1, F.col("_v")))
        aggs.append((lo_v + (hi_v - lo_v) * F.max(pos - F.floor(pos))).alias(name))
    return numbered.where(needed).groupBy(*group_cols).agg(*aggs)


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, fractions: Mapping[str, float],
    *, hot_threshold: int | None = None, bounded: bool = False, extremes: DataFrame | None = None,
) -> DataFrame:
    """One row per group with a column per named fraction. NULL values must
    be filtered out by the caller. ``bounded`` says the caller knows no
    group is hot (for instance, groups inside customers none of which is);
    ``extremes`` gives the non-null values per group (``_rows``), their ``min``
    and ``max`` when already known; ``df`` should then come from a stored
    table, as large groups read it several times."""
    group_cols = list(group_cols)
    narrow = df.select(*group_cols, F.col(value).cast("double").alias("_v"))
    hot = None if bounded else hot_groups(narrow, group_cols, hot_threshold, extremes)
    if hot is None:
        return _by_window(narrow, group_cols, fractions)
    ordinary = _by_window(narrow.join(hot, group_cols, "left_anti"), group_cols, fractions)
    if extremes is None:
        narrow = cut_lineage(narrow.join(hot, group_cols, "left_semi"))
    else:
        extremes = extremes.join(hot, group_cols, "left_semi")
    large = quantiles_of_large_groups(narrow, group_cols, "_v", fractions, extremes)
    return ordinary.unionByName(large)
