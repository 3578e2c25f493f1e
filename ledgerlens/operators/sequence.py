"""Row numbers, previous values and running sums within ordered groups,
without putting any group on a single task.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task. For a customer (or a model run) holding a large share of all rows that
task becomes the whole job. Instead:

1. a sample of the rows gives borders that cut ``(group, order)`` into even
   blocks, and every row finds its block among them;
2. one exchange brings each block to a task of its own, which numbers the rows
   of each group in it;
3. for groups that span blocks, the totals of the blocks before each block are
   added to its rows. A block is in at most two such groups, the ones it
   begins and ends in, so this table has at most two rows per block and is
   broadcast.

Columns added: ``seq_rn`` (1-based position in the group), ``seq_n`` (group
size), ``lag_<c>`` (value on the previous row of the group, NULL on the
first), ``cum_<c>`` (inclusive running sum within the group).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.workspace import cut_lineage

#: Rows of a block at most, but for sampling error.
BLOCK_ROWS = 2_000_000
#: Rows below which another block is not worth its task.
LEAST_BLOCK_ROWS = 10_000
SAMPLES_PER_BLOCK = 30
BORDER_CHARS = 64


def _direction(column: Column, ascending: bool) -> Column:
    return column.asc_nulls_first() if ascending else column.desc_nulls_last()


def _not_after(border: Column, row: Column, keys: Sequence[tuple[str, bool]]) -> Column:
    """Whether the border sorts before the row or equals it, nulls as in the sort."""
    result = F.lit(True)
    for name, ascending in reversed(keys):
        a, b = border.getField(name), row.getField(name)
        low, high = (a, b) if ascending else (b, a)
        before = F.coalesce(low < high, low.isNull() & high.isNotNull())
        result = before | (a.eqNullSafe(b) & result)
    return result


def _blocks(df: DataFrame, keys: Sequence[tuple[str, bool]], blocks: int | None) -> tuple[int, list]:
    """The number of blocks and the sampled rows at which all but the first begin."""
    rows = df.count()
    if blocks is None:
        least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = max(min(least, rows // LEAST_BLOCK_ROWS), -(-rows // BLOCK_ROWS))
    wanted = blocks * SAMPLES_PER_BLOCK
    if blocks <= 1 or rows == 0:
        return 1, []
    sample = df if rows <= wanted else df.sample(wanted / rows, seed=7)
    # a border need not be a row, and the beginning of a long text tells enough
    sample = sample.withColumns({f.name: F.left(F.col(f"`{f.name}`"), F.lit(BORDER_CHARS)) for f in df.schema if isinstance(f.dataType, T.StringType)})
    ordered = sample.orderBy(*(_direction(F.col(f"`{name}`"), up) for name, up in keys)).collect()
    borders = [ordered[len(ordered) * i // blocks] for i in range(1, blocks)] if ordered else []
    return len(borders) + 1, borders


def _block_of(row: Column, borders: list, keys: Sequence[tuple[str, bool]], schema) -> Column:
    """How many borders lie at or before the row, by binary search."""
    if not borders:
        return F.lit(0)
    table = F.array(*(F.struct(*(F.lit(b[f.name]).cast(f.dataType).alias(f.name) for f in schema)) for b in borders))
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]

    def step(found: Column, size: Column) -> Column:
        further = found + size
        return F.when(
            (further <= len(borders)) & _not_after(F.get(table, further - 1), row, keys), further
        ).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def number_blocks(
    df: DataFrame, groups: Sequence[str], order: Sequence[tuple[str, bool]],
    lag: Sequence[str] = (), cumsum: Sequence[str] = (), num_partitions: int | None = None,
) -> DataFrame:
    """Rows numbered within each block and group: one exchange of the rows, planned but not run."""
    keys = [*((g, True) for g in groups), *order]
    names = list(dict.fromkeys(name for name, _ in keys))
    narrow = df.select(*(F.col(f"`{name}`") for name in names))
    blocks, borders = _blocks(narrow, keys, num_partitions)

    # the row travels as one struct, so its columns cannot clash with those added here
    row = F.col("row")
    packed = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))
    dealt = packed.select(
        "row",
        F.struct(F.lit(0).alias("all"), *(row.getField(g).alias(f"g{i}") for i, g in enumerate(groups))).alias("group"),
        _block_of(row, borders, keys, narrow.schema).alias("block"),
    ).repartitionById(blocks, F.col("block"))

    block = Window.partitionBy("block", "group")
    rows = block.orderBy(*(_direction(row.getField(name), up) for name, up in order))
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dealt.select(
        "row", "group", "block",
        F.row_number().over(rows).cast("long").alias("position"),
        F.count(F.lit(1)).over(block).alias("size"),
        F.struct(F.lit(0).alias("none"), *(F.lag(row.getField(c)).over(rows).alias(f"v{i}") for i, c in enumerate(lag))).alias("lags"),
        F.struct(F.lit(0).alias("none"), *(
            F.sum(F.coalesce(row.getField(c), F.lit(0))).over(so_far).alias(f"v{i}") for i, c in enumerate(cumsum)
        )).alias("sums"),
    )


def sequence(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool]],
    *,
    lag: Sequence[str] = (),
    cumsum: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows within groups in ``order`` (pairs of column and ascending).

    The order must be total within a group (end it with a unique column):
    rows with equal sort keys stay in one block, so a total order is also
    what keeps every block small. Columns may have any names.
    """
    row = F.col("row")
    numbered = cut_lineage(number_blocks(df, group_cols, order, lag, cumsum, num_partitions))
    carried = _carried(numbered, lag, cumsum)
    same_block = [numbered[c].eqNullSafe(carried[f"of_{c}"]) for c in ("block", "group")]
    joined = numbered.join(F.broadcast(carried), reduce(Column.__and__, same_block), "left")
    starts_block = (F.col("position") == 1) & F.col("of_block").isNotNull()
    return joined.select(
        *(row.getField(c).alias(c) for c in df.columns),
        (F.col("position") + F.coalesce("rows_before", F.lit(0))).alias("seq_rn"),
        F.coalesce("group_rows", "size").alias("seq_n"),
        *(F.when(starts_block, F.col(f"before.v{i}")).otherwise(F.col(f"lags.v{i}")).alias(f"lag_{c}") for i, c in enumerate(lag)),
        *((F.col(f"sums.v{i}") + F.coalesce(f"sum_before{i}", F.lit(0))).alias(f"cum_{c}") for i, c in enumerate(cumsum)),
    )


def _carried(numbered: DataFrame, lag: Sequence[str], cumsum: Sequence[str]) -> DataFrame:
    """What the earlier blocks of its group bring to each block, for groups
    with several blocks."""
    row = F.col("row")
    totals = numbered.groupBy("block", "group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by(F.struct(F.lit(0).alias("none"), *(row.getField(c).alias(f"v{i}") for i, c in enumerate(lag))), "position").alias("last"),
        *(F.sum(F.coalesce(row.getField(c), F.lit(0))).alias(f"sum{i}") for i, c in enumerate(cumsum)),
    )
    group = Window.partitionBy("group")
    in_order = group.orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        F.col("block").alias("of_block"), F.col("group").alias("of_group"),
        F.count(F.lit(1)).over(group).alias("blocks"),
        F.sum("rows").over(group).alias("group_rows"),
        F.sum("rows").over(before).alias("rows_before"),
        F.lag("last").over(in_order).alias("before"),
        *(F.sum(f"sum{i}").over(before).alias(f"sum_before{i}") for i in range(len(cumsum))),
    ).where("blocks > 1")
