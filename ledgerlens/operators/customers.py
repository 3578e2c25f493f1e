"""Statistics of whole customer histories, many customers at a time.

Spark brings each customer's statements together in statement order; a task
then reads them in batches and computes a statistic for all measures of all
customers with equally many statements at once. Statements are never turned
into one row per measure, so neither the shuffle nor the sort grows with the
number of measures. For customers that fit a task; statistics of larger ones
come from ``operators.large_customers``, which agrees with this module.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.large_customers import COUNTS, summarise_large
from ledgerlens.operators.panel import ORD, is_text, to_long
from ledgerlens.operators.summaries import FROM_END, StatFn, summarise
from ledgerlens.schema import KEY

#: Values that are looked at together, at most, unless one measure of one customer has more.
CELLS = 4_000_000


class Histories:
    """Values by customer, statement and measure; NaN is a missing value.
    Every method gives the results by customer and measure and which are known."""

    def __init__(self, values: np.ndarray):
        self.values, self.present = values, ~np.isnan(values)
        self.n = self.present.sum(axis=1)
        self.low = np.where(self.present, values, np.inf).min(axis=1)
        self.high = np.where(self.present, values, -np.inf).max(axis=1)
        self._sorted = self._offsets = None

    def _at(self, values: np.ndarray, position: np.ndarray) -> np.ndarray:
        return np.take_along_axis(values, position[:, None], axis=1)[:, 0]

    def sorted(self) -> np.ndarray:
        if self._sorted is None:
            self._sorted = np.sort(self.values, axis=1)
        return self._sorted

    def _average(self) -> np.ndarray:
        return np.where(self.present, self.values, 0.0).sum(axis=1) / self.n

    def offsets(self) -> np.ndarray:
        """Distances from the mean, exactly 0 where all values are equal."""
        if self._offsets is None:
            varied = self.present & (self.low != self.high)[:, None]
            self._offsets = np.where(varied, self.values - self._average()[:, None], 0.0)
        return self._offsets

    def mean(self):
        return self._average(), self.n > 0

    def var(self):
        off = self.offsets()
        return ((off**2).sum(axis=1) - off.sum(axis=1) ** 2 / self.n) / (self.n - 1), self.n > 1

    def std(self):
        var, known = self.var()
        return np.sqrt(np.where(var < 0, 0.0, var)), known

    def skew(self):
        off, n = self.offsets(), self.n
        g1 = np.sqrt(n) * (off**3).sum(axis=1) / (off**2).sum(axis=1) ** 1.5
        return np.where(self.low == self.high, 0.0, g1 * np.sqrt(n * (n - 1.0)) / (n - 2)), n > 2

    def min(self):
        return self.low, self.n > 0

    def max(self):
        return self.high, self.n > 0

    def median(self):
        last = np.maximum(self.n - 1, 0)
        low, high = self._at(self.sorted(), last // 2), self._at(self.sorted(), (last + 1) // 2)
        return low + (high - low) * (last % 2 / 2), self.n > 0

    def first(self):
        return self._at(self.values, self.present.argmax(axis=1)), self.n > 0

    def last(self):
        return self._at(self.values, self.values.shape[1] - 1 - self.present[:, ::-1].argmax(axis=1)), self.n > 0

    def last_row(self):
        return self.values[:, -1], self.present[:, -1]

    def diff1(self):
        if self.values.shape[1] == 1:
            return self.values[:, -1], np.zeros(self.n.shape, dtype=bool)
        return self.values[:, -1] - self.values[:, -2], self.present[:, -1] & self.present[:, -2]

    def count(self):
        return self.n, np.ones(self.n.shape, dtype=bool)

    def nunique(self):
        values = self.sorted()
        steps = (values[:, 1:] != values[:, :-1]) & ~np.isnan(values[:, 1:])
        return steps.sum(axis=1) + (self.n > 0), np.ones(self.n.shape, dtype=bool)


STATISTICS: dict[str, Callable] = {
    "mean": Histories.mean, "avg": Histories.mean, "std": Histories.std, "var": Histories.var, "min": Histories.min,
    "max": Histories.max, "median": Histories.median, "skew": Histories.skew, "first": Histories.first,
    "last": Histories.last, "last_row": Histories.last_row, "diff1": Histories.diff1, "count": Histories.count,
    "nunique": Histories.nunique,
}
#: Statistics of text measures, by the one of their codes that they are read from.
TEXTS = {"last_text": "last", "first_text": "first", "last_row_text": "last_row"}


def whole_customers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, cut only where a customer begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        begins = np.flatnonzero(batch.column(1).to_numpy() == 1)
        if held and len(begins):
            yield pa.Table.from_batches([*held, batch.slice(0, begins[-1])])
            held = []
            batch = batch.slice(begins[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.float64()).to_numpy()


def _compute(table: pa.Table, numbers: int, names: Sequence[str]) -> pa.RecordBatch:
    """One row per customer of ``table``, with an array over the measures for each statistic."""
    texts = [column.combine_chunks().dictionary_encode() for column in table.columns[3:]]
    rows = pa.concat_arrays([c.flatten() for c in table.column(2).chunks]).to_numpy(zero_copy_only=False).reshape(-1, numbers)
    codes = [t.indices.cast(pa.float64()).to_numpy(zero_copy_only=False)[:, None] for t in texts]
    values = np.concatenate([rows, *codes], axis=1)
    begins = np.flatnonzero(_numbers(table.column(1)) == 1)
    lengths = np.diff(begins, append=len(values))
    shape = (len(begins), values.shape[1])
    found = {s: (np.zeros(shape), np.zeros(shape, dtype=bool)) for s in names}
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        of = begins[same][:, None] + np.arange(length)
        width = max(1, CELLS // of.size)
        for i in range(0, shape[1], width):
            with np.errstate(all="ignore"):
                histories = Histories(values[of, i : i + width])
                for s in names:
                    for into, result in zip(found[s], STATISTICS[TEXTS.get(s, s)](histories)):
                        into[same, i : i + width] = result

    offsets = pa.array(np.arange(len(begins) + 1, dtype="int32") * shape[1])
    out = [table.column(0).take(pa.array(begins)).combine_chunks()]
    for s, (result, known) in found.items():
        if s in TEXTS:
            parts = [pa.nulls(len(begins), pa.string())] * numbers
            for i, text in enumerate(texts, numbers):
                code = pa.array(result[:, i], mask=~known[:, i]).cast(pa.int32())
                parts.append(text.dictionary.take(code).cast(pa.string()))
            by_measure = np.arange(shape[0] * shape[1]).reshape(shape[1], shape[0]).T.ravel()
            cells = pa.concat_arrays(parts).take(pa.array(by_measure))
        else:
            if s not in COUNTS:
                known[:, numbers:] = False
            cells = pa.array(result.ravel(), mask=~known.ravel())
        out.append(pa.ListArray.from_arrays(offsets, cells))
    return pa.RecordBatch.from_arrays(out, names=[KEY, *names])


def array_order(df: DataFrame, measures: Sequence[str]) -> list[str]:
    """Numeric measures, then text measures: the order of the arrays."""
    return sorted(measures, key=lambda m: is_text(df, m))


def customer_arrays(ordered: DataFrame, measures: Sequence[str], stats: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """One row per customer with an array for each statistic, and the measures
    in the order of the arrays. ``ordered`` comes from ``operators.history``
    and lies in statement order, customer by customer."""
    numbers = [m for m in measures if not is_text(ordered, m)]
    texts = array_order(ordered, measures)[len(numbers):]
    width = len(numbers)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_customers(b for b in batches if b.num_rows):
            yield _compute(table, width, stats)

    rows = ordered.select(KEY, ORD, F.array(*[F.col(f"`{m}`").cast("double") for m in numbers]).alias("numbers"), *[F.col(f"`{m}`") for m in texts])
    kinds = [f"{s} array<{'string' if s in TEXTS else 'double'}>" for s in stats]
    return rows.mapInArrow(compute, f"{KEY} {rows.schema[KEY].dataType.simpleString()}, {', '.join(kinds)}"), numbers + texts


def unpacked(arrays: DataFrame, names: Sequence[str], stats: Sequence[str], others: Sequence[str] = ()) -> DataFrame:
    """``(customer_ID, <others>, column_name, <stats>)``: a row per measure from the arrays over ``names``."""
    named = arrays.withColumn("column_name", F.array(*map(F.lit, names)))
    return named.select(KEY, *others, F.inline(F.arrays_zip("column_name", *stats))).toDF(KEY, *others, "column_name", *stats)


def packed(rows: DataFrame, names: Sequence[str], stats: Sequence[str], others: Sequence[str] = ()) -> DataFrame:
    """The inverse of ``unpacked``, for a few large customers that have a row for every measure."""
    place = F.array_position(F.array(*map(F.lit, names)), F.col("column_name"))
    by_measure = F.sort_array(F.collect_list(F.struct(place.alias("place"), *stats)))
    arrays = rows.groupBy(KEY, *others).agg(by_measure.alias("of"))
    return arrays.select(KEY, *others, *[F.col(f"of.{s}").alias(s) for s in stats])


def widened(arrays: DataFrame, names: Sequence[str], columns: Iterable[tuple[str, str]], others: Sequence[str] = ()) -> DataFrame:
    """One row per customer with a column ``<measure>_<statistic>`` for each pair, read from the arrays over ``names``."""
    at = {name: i for i, name in enumerate(names)}
    # SQL text, since a function call for each of a thousand columns takes the driver longer than the query.
    return arrays.selectExpr(*[f"`{c}`" for c in (KEY, *others)], *[f"get(`{s}`, {at[m]}) AS `{m}_{s}`" for m, s in columns])


def summary_arrays(ordered: DataFrame, measures: Sequence[str], stats: Sequence[str] | Mapping[str, Iterable[str] | None], *,
                   bounded: bool) -> DataFrame:
    """One row per customer with an array over ``array_order`` for each
    statistic, however large the customer. ``stats`` may map a statistic to the
    measures it is wanted for; others may then be NULL in its array."""
    names = list(stats)
    if bounded:
        return customer_arrays(ordered, measures, names)[0]
    rows = summarise_large(ordered, measures, stats if isinstance(stats, Mapping) else dict.fromkeys(names))
    return packed(rows.withColumns({s: F.col(s).cast("double") for s in names if s in COUNTS}), array_order(ordered, measures), names)


def summarise_customers(ordered: DataFrame, measures: Sequence[str], stats: Mapping[str | StatFn, Iterable[str] | None], *,
                        text_last: bool = False, bounded: bool) -> DataFrame:
    """What ``summarise`` gives for the long form of ``ordered``. ``bounded``
    says that every customer fits a task."""
    if any(callable(s) for s in stats):
        return summarise(to_long(ordered, [KEY, ORD, FROM_END], measures), stats, text_last=text_last, bounded=bounded)
    names = [*stats, *(["last_text"] if text_last else [])]
    if bounded:
        rows = unpacked(*customer_arrays(ordered, measures, names), names)
    else:
        rows = summarise_large(ordered, measures, dict(stats) | ({"last_text": None} if text_last else {}))

    def kept(name: str, columns: Iterable[str] | None):
        value = F.col(name).cast("long") if name in COUNTS else F.col(name)
        return (value if columns is None else F.when(F.col("column_name").isin(list(columns)), value)).alias(name)

    return rows.select(KEY, "column_name", *[kept(s, c) for s, c in stats.items()], *(["last_text"] if text_last else []))
