"""Statement positions within each customer's history.

``with_order`` numbers every statement of a customer in statement order
(``S_2``, then ``statement_id``): ``_ord`` (1 = first statement),
``_from_end`` (1 = last statement), ``_n`` (statements of the customer) and
optionally ``lag_S_2`` (previous statement date).

Ordinary customers are numbered by a window partitioned by customer; the
panel is shuffled by customer once, and later aggregations by customer reuse
that partitioning. Customers too large for one task (see
``operators.hot``) are numbered by the skew-safe sequence operator on a
narrow projection and joined back on the unique ``statement_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.hot import hot_groups
from ledgerlens.operators.panel import ORD
from ledgerlens.operators.sequence import sequence
from ledgerlens.operators.summaries import FROM_END
from ledgerlens.schema import DATE, KEY, SEQ
from ledgerlens.workspace import materialised


def _windowed(panel: DataFrame, lag_date: bool) -> DataFrame:
    ordered = Window.partitionBy(KEY).orderBy(F.col(DATE).asc_nulls_first(), F.col(SEQ).asc_nulls_first())
    whole = Window.partitionBy(KEY)
    rn = F.row_number().over(ordered)
    n = F.count(F.lit(1)).over(whole)
    cols = {ORD: rn.cast("long"), "_n": n.cast("long")}
    if lag_date:
        cols[f"lag_{DATE}"] = F.lag(DATE).over(ordered)
    out = panel.withColumns(cols)
    return out.withColumn(FROM_END, F.col("_n") - F.col(ORD) + 1)


def _sequenced(panel: DataFrame, lag_date: bool) -> DataFrame:
    narrow = panel.select(KEY, DATE, SEQ)
    seq = sequence(narrow, [KEY], [(DATE, True), (SEQ, True)], lag=[DATE] if lag_date else [])
    cols = [F.col(SEQ), F.col("seq_rn").alias(ORD), F.col("seq_n").alias("_n")]
    if lag_date:
        cols.append(F.col(f"lag_{DATE}"))
    out = panel.join(seq.select(*cols), SEQ)
    return out.withColumn(FROM_END, F.col("_n") - F.col(ORD) + 1)


def hot_customers(panel: DataFrame, hot_threshold: int | None = None) -> DataFrame | None:
    """Keys of customers too large for one task, or None when there are none."""
    return hot_groups(panel.select(KEY), [KEY], hot_threshold)


def with_order(panel: DataFrame, *, lag_date: bool = False, hot_threshold: int | None = None) -> DataFrame:
    """The panel with each statement's position in its customer's history."""
    if ORD in panel.columns:
        return panel
    return per_customer(panel, lambda ordered, bounded: ordered, lag_date=lag_date, hot_threshold=hot_threshold)


def split_customers(panel: DataFrame, hot_threshold: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``(statements of ordinary customers, those of customers too large for
    one task or None)``. With large customers the panel is stored first, so
    that both parts read it instead of cleaning the raw statements twice."""
    hot = hot_customers(panel, hot_threshold)
    if hot is None:
        return panel, None
    panel = materialised(panel, "statements")
    return panel.join(hot, KEY, "left_anti"), panel.join(hot, KEY, "left_semi")


def per_customer(panel: DataFrame, compute: Callable[[DataFrame, bool], DataFrame], *, lag_date: bool = False,
                 hot_threshold: int | None = None) -> DataFrame:
    """``compute(ordered statements, bounded)`` for all customers.

    Ordinary customers are ordered by a window and computed with ``bounded``
    true: everything about one of them fits a task, on one exchange. Only
    large customers take the way that spreads them over many tasks."""
    ordinary, large = split_customers(panel, hot_threshold)
    out = compute(_windowed(ordinary, lag_date), True)
    return out if large is None else out.unionByName(compute(_sequenced(large, lag_date), False))
