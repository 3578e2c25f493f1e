"""Per-entity statistics over the long form of a panel.

``summarise`` takes the long form (see ``operators.panel.to_long``) plus the
order key and computes, per ``(entity, column_name)``, any of:

========== ==========================================================
mean, avg  average of non-null values
std, var   sample forms, NULL below two values
min, max   extremes of non-null values
median     exact, averaging the middle pair (distributed order statistic)
skew       bias-corrected sample skewness (NULL below 3, 0 if constant)
first      first non-null value in statement order
last       last non-null value in statement order (``last_text`` for text)
last_row   value on the last statement, NULL kept
count      non-null values
nunique    distinct non-null values
========== ==========================================================

Each statistic may be restricted to a set of columns; other columns feed it
nothing and get NULL (0 for count and nunique). Every aggregate here supports
partial aggregation, so a customer with a huge history is combined on the map
side before the shuffle. ``nunique`` adds a second exchange on
``(entity, column, value)``, which keeps its memory bounded per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_non_null, last_non_null, sample_skew
from ledgerlens.operators.panel import ORD
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.schema import KEY

StatFn = Callable[[Column, Column], Column]

STATISTICS: dict[str, StatFn] = {
    "mean": lambda v, o: F.avg(v),
    "avg": lambda v, o: F.avg(v),
    "std": lambda v, o: F.stddev_samp(v),
    "var": lambda v, o: F.var_samp(v),
    "min": lambda v, o: F.min(v),
    "max": lambda v, o: F.max(v),
    "median": lambda v, o: F.median(v),
    "skew": lambda v, o: sample_skew(v),
    "first": lambda v, o: first_non_null(v, o),
    "last": lambda v, o: last_non_null(v, o),
    "last_row": lambda v, o: F.max_by(v, o),
    # last statement's value minus the one before; needs ``_from_end``
    # (1 on the last statement, 2 on the one before)
    "diff1": lambda v, o: F.max(F.when(F.col(FROM_END) == 1, v)) - F.max(F.when(F.col(FROM_END) == 2, v)),
}

FROM_END = "_from_end"

_COUNTING = {"count", "nunique"}


def stat_name(stat: str | StatFn) -> str:
    return stat.__name__ if callable(stat) else stat


def _masked(c: Column, columns: Iterable[str] | None) -> Column:
    if columns is None:
        return c
    return F.when(F.col("column_name").isin(list(columns)), c)


def _value_token() -> Column:
    """Numeric or text value as one comparable token, for distinct counts."""
    v = F.col("value")
    normalised = F.when(v == 0, F.lit(0.0)).otherwise(v)
    return F.coalesce(F.col("text_value"), normalised.cast("string"))


def with_value_ranks(long_df: DataFrame, groups: list[str], fraction: float = 0.5) -> tuple[DataFrame, Column]:
    """Number each group's non-null values in value order (a window on the
    groups, so on data already partitioned by a prefix of them no shuffle
    is added) and return the aggregate that reads the exact interpolated
    quantile at ``fraction`` from the numbered rows. For groups that fit
    one task."""
    v = F.col("value")
    ordered = Window.partitionBy(*groups).orderBy(v.asc_nulls_last())
    numbered = long_df.withColumns({
        "_vrn": F.row_number().over(ordered),
        "_vn": F.count(v).over(Window.partitionBy(*groups)),
    })
    pos = (F.col("_vn") - 1).cast("double") * F.lit(float(fraction))
    lo = F.max(F.when(F.col("_vrn") == F.floor(pos) + 1, v))
    hi = F.max(F.when(F.col("_vrn") == F.ceil(pos) + 1, v))
    return numbered, lo + (hi - lo) * F.max(pos - F.floor(pos))


def summarise(
    long_df: DataFrame,
    stats: Mapping[str | StatFn, Iterable[str] | None],
    *,
    by: Iterable[str] = ("customer_ID",),
    text_last: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Statistics per ``by + column_name``; ``stats`` maps a statistic name to
    the columns it applies to (None: all). A function of the value and order
    columns that returns an aggregate may stand for a name; its result column
    is named after it. ``bounded`` says no ``by`` group
    is too large for one task, so exact medians need no hot-group check."""
    by = list(by)
    v, o = F.col("value"), F.col(ORD) if ORD in long_df.columns else None
    aggs: list[Column] = []
    median_cols: list[str] | None = None
    for name, cols in stats.items():
        cols = None if cols is None else list(cols)
        if name == "median":
            median_cols = cols
            continue
        if name == "count":
            present = F.when(F.col("value").isNotNull() | F.col("text_value").isNotNull(), F.lit(1))
            agg = F.count(_masked(present, cols))
        elif name == "nunique":
            agg = F.count_distinct(_masked(_value_token(), cols))
        else:
            agg = (name if callable(name) else STATISTICS[name])(_masked(v, cols), o)
        if cols is not None:
            agg = F.when(F.col("column_name").isin(cols), agg)
        aggs.append(agg.alias(stat_name(name)))
    if text_last:
        aggs.append(last_non_null(F.col("text_value"), o).alias("last_text"))
    if "median" in stats and bounded:
        # Every group fits one task: number the values of each group in
        # value order with a window on the same partitioning as the
        # aggregate (no further shuffle) and read the middle pair in the
        # same aggregation.
        groups = [*by, "column_name"]
        numbered, median = with_value_ranks(long_df, groups)
        if median_cols is not None:
            median = F.when(F.col("column_name").isin(median_cols), median)
        out = numbered.groupBy(*groups).agg(*aggs, median.alias("median"))
        names = [stat_name(s) for s in stats] + (["last_text"] if text_last else [])
        return out.select(*groups, *names)
    out = long_df.groupBy(*by, "column_name").agg(*(aggs or [F.count(F.lit(1)).alias("_rows")]))
    if "median" not in stats:
        return out
    # The exact median buffers a group's values when computed by an
    # aggregate; the order-statistic operator spreads large groups (a
    # customer with a huge history) over many tasks instead.
    present = long_df.where(v.isNotNull())
    if median_cols is not None:
        present = present.where(F.col("column_name").isin(median_cols))
    medians = exact_quantiles(present, [*by, "column_name"], "value", {"median": 0.5}, bounded=bounded)
    names = [stat_name(s) for s in stats] + (["last_text"] if text_last else [])
    return out.join(medians, [*by, "column_name"], "left").select(*by, "column_name", *names)


def from_wide(wide: DataFrame, key: str, columns: list[str], stat_names: list[str], others: Sequence[str] = ()) -> DataFrame:
    """Columns ``<column>_<stat>`` of a wide table as one row per entity and column."""
    present = set(wide.columns)
    entries = []
    for c in columns:
        fields = [f"`{c}_{s}` AS `{s}`" if f"{c}_{s}" in present else f"NULL AS `{s}`" for s in stat_names]
        entries.append(f"struct('{c}' AS column_name, {', '.join(fields)})")
    return wide.selectExpr(*[f"`{c}`" for c in (key, *others)], f"inline(array({', '.join(entries)}))")


def select_statistics(wide: DataFrame, stats: Sequence[str], keep: Sequence[str] = (KEY,)) -> DataFrame:
    """``keep`` and the features ``<measure>_<statistic>`` of the given statistics, in the table's order."""
    return wide.select(*[f"`{c}`" for c in wide.columns if c in keep or c.rpartition("_")[2] in set(stats)])
