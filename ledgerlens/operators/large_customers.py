"""Statistics of customers whose statements do not fit one task.

Every task adds up the statements that it holds, for all measures at once, so
a customer's history is never brought together. What the tasks send is one row
per batch of statements and measure; those rows are then combined. A median is
found by its digits: values become whole numbers in the same order, and each
pass counts the next sixteen bits of those that agree with what is known so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_non_null, last_non_null
from ledgerlens.operators.panel import ORD, is_text
from ledgerlens.operators.summaries import FROM_END
from ledgerlens.schema import KEY
from ledgerlens.workspace import materialised

COUNTS = ("count", "nunique")
TEXT_STATS = {"last_text": lambda t, o: last_non_null(t, o), "first_text": lambda t, o: first_non_null(t, o),
              "last_row_text": lambda t, o: F.max_by(t, o)}
DIGIT_BITS, DIGITS = 16, 4


def _by_customer(batch: pa.RecordBatch, measures: int) -> Iterator[tuple[object, np.ndarray, np.ndarray, np.ndarray]]:
    """The key, positions from both ends, and values (by statement and measure) of each customer in the batch."""
    keys = batch.column(0).dictionary_encode()
    values = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(-1, measures)
    at, from_end, codes = batch.column(1).to_numpy(), batch.column(2).to_numpy(), keys.indices.to_numpy(zero_copy_only=False)
    for code in range(len(keys.dictionary)):
        rows = codes == code
        yield keys.dictionary[code].as_py(), at[rows], from_end[rows], values[rows]


def _batches(rows: DataFrame, measures: int, of_customer: Callable, columns: str) -> DataFrame:
    """The columns that ``of_customer`` makes of every customer's part of each batch, with the key."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for key, *part in _by_customer(batch, measures):
                    found = of_customer(key, *part)
                    keys = pa.array([key] * len(next(iter(found.values()))), batch.schema.field(0).type)
                    yield pa.RecordBatch.from_pydict({KEY: keys} | found)

    return rows.select(KEY, ORD, FROM_END, "numbers").mapInArrow(compute, f"{KEY} {rows.schema[KEY].dataType.simpleString()}, {columns}")


def _part(key, at: np.ndarray, from_end: np.ndarray, values: np.ndarray) -> dict[str, pa.Array]:
    """Counts, moments about the part's own mean, extremes and end values of every measure."""
    present = ~np.isnan(values)
    n = present.sum(axis=0)
    known = n > 0
    with np.errstate(all="ignore"):
        mean = np.where(present, values, 0.0).sum(axis=0) / n
        off = np.where(present, values - mean, 0.0)
    first = np.where(present, at[:, None], np.iinfo("int64").max).argmin(axis=0)
    last = np.where(present, at[:, None], -1).argmax(axis=0)
    columns = np.arange(values.shape[1])
    found = {
        "mean": mean, "m2": (off**2).sum(axis=0), "m3": (off**3).sum(axis=0),
        "low": np.where(present, values, np.inf).min(axis=0), "high": np.where(present, values, -np.inf).max(axis=0),
        "first": values[first, columns], "first_at": at[first], "last": values[last, columns], "last_at": at[last],
    }
    ends = {}
    for place in (1, 2):
        row = values[from_end == place]
        value = row[0] if len(row) else np.full(len(columns), np.nan)
        ends[f"end{place}"] = pa.array(value, mask=np.isnan(value))
    return {"place": pa.array(columns.astype("int32")), "n": pa.array(n)} | {c: pa.array(v, mask=~known) for c, v in found.items()} | ends


PART_COLUMNS = (
    "place int, n long, mean double, m2 double, m3 double, low double, high double, first double, first_at long, "
    "last double, last_at long, end1 double, end2 double"
)


def _moments(rows: DataFrame, measures: int) -> DataFrame:
    """One row per customer and measure with every statistic that tasks can add up."""
    parts = materialised(_batches(rows, measures, _part, PART_COLUMNS), "customer_parts")
    by = [KEY, "place"]
    whole = parts.groupBy(*by).agg(
        F.sum("n").alias("count"), (F.sum(F.col("mean") * F.col("n")) / F.nullif(F.sum("n"), F.lit(0))).alias("average"),
        F.min("low").alias("min"), F.max("high").alias("max"), F.min_by("first", "first_at").alias("first"),
        F.max_by("last", "last_at").alias("last"), F.max("end1").alias("last_row"), (F.max("end1") - F.max("end2")).alias("diff1"),
    )
    n, off = F.col("n"), F.col("mean") - F.col("average")
    spread = parts.join(whole.select(*by, "average"), by).groupBy(*by).agg(
        F.sum(F.col("m2") + n * off * off).alias("m2"),
        F.sum(F.col("m3") + 3 * off * F.col("m2") + n * off * off * off).alias("m3"),
    )
    n, m2, same = F.col("count"), F.col("m2"), F.col("min") == F.col("max")
    var = F.when(n > 1, F.when(same, F.lit(0.0)).otherwise(m2 / (n - 1)))
    g1 = F.sqrt(n) * F.col("m3") / F.nullif(F.pow(m2, F.lit(1.5)), F.lit(0.0))
    skew = F.when(n > 2, F.when(same, F.lit(0.0)).otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))
    return whole.join(spread, by).select(
        *by, "count", F.col("average").alias("mean"), F.col("average").alias("avg"), var.alias("var"), F.sqrt(var).alias("std"),
        skew.alias("skew"), "min", "max", "first", "last", "last_row", "diff1",
    )


def _ordered_bits(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the values."""
    bits = (values + 0.0).view("int64")
    return bits ^ ((bits >> 63) & np.int64(2**63 - 1))


def _values_of(bits: np.ndarray) -> np.ndarray:
    return (bits ^ ((bits >> 63) & np.int64(2**63 - 1))).view("float64")


def _medians(rows: DataFrame, measures: int, counts: DataFrame) -> DataFrame:
    """``(customer_ID, place, median)``. ``counts`` has the values per customer and measure."""
    # A few large customers: a number for each measure and each of the two middle positions.
    rank: dict[object, np.ndarray] = {}
    for r in counts.collect():
        rank.setdefault(r[KEY], np.full((2, measures), -1, dtype="int64"))[:, r["place"]] = [(r["count"] - 1) // 2, r["count"] // 2]
    known = {key: np.zeros((2, measures), dtype="int64") for key in rank}

    for digit in range(DIGITS):
        shift = DIGIT_BITS * (DIGITS - 1 - digit)

        def next_digits(key, at, from_end, values, shift=shift, first=digit == 0, known=known):
            bits, present = _ordered_bits(values), ~np.isnan(values)
            found = []
            for middle in (0, 1):
                here = present if first else present & (bits >> (shift + DIGIT_BITS) == known[key][middle])
                place = np.nonzero(here)[1]
                digits = bits[here] >> shift
                code = ((place + middle * measures) << DIGIT_BITS) | ((digits + 2**15 if first else digits) & 0xFFFF)
                found.append(np.unique(code, return_counts=True))
            return {"code": pa.array(np.concatenate([f[0] for f in found])), "rows": pa.array(np.concatenate([f[1] for f in found]))}

        seen = _batches(rows, measures, next_digits, "code long, rows long").groupBy(KEY, "code").agg(F.sum("rows").alias("rows"))
        wanted = seen.sparkSession.createDataFrame(
            [(key, i, int(r)) for key, ranks in rank.items() for i, r in enumerate(ranks.ravel()) if r >= 0],
            f"{KEY} {rows.schema[KEY].dataType.simpleString()}, of int, rank long",
        )
        seen = seen.withColumn("of", F.shiftright("code", DIGIT_BITS).cast("int"))
        up_to = F.sum("rows").over(Window.partitionBy(KEY, "of").orderBy("code"))
        held = seen.withColumn("before", up_to - F.col("rows")).join(F.broadcast(wanted), [KEY, "of"])
        for r in held.where((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("rows"))).collect():
            at = divmod(r["of"], measures)
            number = r["code"] & 0xFFFF
            known[r[KEY]][at] = number - 2**15 if digit == 0 else (int(known[r[KEY]][at]) << DIGIT_BITS) | number
            rank[r[KEY]][at] = r["rank"] - r["before"]

    middles = {key: _values_of(bits) for key, bits in known.items()}
    found = [(key, i, float(low + (high - low) / 2)) for key, m in middles.items() for i, (low, high) in enumerate(m.T) if rank[key][0, i] >= 0]
    return rows.sparkSession.createDataFrame(found, f"{KEY} {rows.schema[KEY].dataType.simpleString()}, place int, median double")


def _distinct(rows: DataFrame, measures: int, places: Sequence[int]) -> DataFrame:
    """``(customer_ID, place, nunique)`` of the measures at ``places``."""

    def values_once(key, at, from_end, values):
        once = [np.unique(v[~np.isnan(v)]) + 0.0 for v in values[:, list(places)].T]
        return {"place": pa.array(np.repeat(np.array(places, dtype="int32"), [len(v) for v in once])), "value": pa.array(np.concatenate(once))}

    found = _batches(rows, measures, values_once, "place int, value double")
    return found.groupBy(KEY, "place").agg(F.count_distinct("value").alias("nunique"))


def _texts(rows: DataFrame, names: Sequence[str], stats: Iterable[str]) -> DataFrame:
    """The statistics that texts have, one row per customer and text measure."""
    makers = TEXT_STATS | {"count": lambda t, o: F.count(t), "nunique": lambda t, o: F.count_distinct(t)}
    stats = [s for s in stats if s in makers]

    def of(name: str) -> DataFrame:
        found = [makers[s](F.col(f"`{name}`"), F.col(ORD)).alias(s) for s in stats]
        return rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"), *found).select(KEY, F.lit(name).alias("column_name"), *stats)

    return reduce(DataFrame.unionByName, map(of, names))


def summarise_large(ordered: DataFrame, measures: Sequence[str], stats: Mapping[str, Iterable[str] | None]) -> DataFrame:
    """``(customer_ID, column_name, <stats>)`` with a row for every customer
    and measure. ``stats`` maps each statistic to the measures it is wanted
    for (None: all); others may have NULL there."""
    names, texts = [m for m in measures if not is_text(ordered, m)], [m for m in measures if is_text(ordered, m)]
    numbers = F.array(*[F.col(f"`{m}`").cast("double") for m in names]).alias("numbers")
    rows = materialised(ordered.select(KEY, ORD, FROM_END, numbers, *[F.col(f"`{m}`") for m in texts]), "large_customers")
    parts = []
    if names:
        wanted = {s: [i for i, m in enumerate(names) if columns is None or m in set(columns)] for s, columns in stats.items()}
        found = _moments(rows, len(names))
        if "median" in stats:
            counts = found.where(F.col("place").isin(wanted["median"]) & (F.col("count") > 0)).select(KEY, "place", "count")
            found = found.join(_medians(rows, len(names), counts), [KEY, "place"], "left")
        if wanted.get("nunique"):
            found = found.join(_distinct(rows, len(names), wanted["nunique"]), [KEY, "place"], "left")
        found = found.withColumn("column_name", F.get(F.array(*map(F.lit, names)), F.col("place")))
        parts.append(found.select(KEY, "column_name", *[s for s in stats if s in found.columns]))
    if texts:
        parts.append(_texts(rows, texts, stats))
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    missing = {s: F.lit(None).cast("string" if s in TEXT_STATS else "double") for s in stats if s not in out.columns}
    counted = {s: F.coalesce(s, F.lit(0)).cast("long") for s in stats if s in COUNTS and s in out.columns}
    return materialised(out.withColumns(missing | counted).select(KEY, "column_name", *stats), "large_summary")
