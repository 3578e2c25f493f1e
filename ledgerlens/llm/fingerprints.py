"""Document fingerprints from improbable features.

Every window of bytes has an entropy, here the collision entropy: the number of
equal byte pairs in it. Windows are ranked by how rare their entropy is in the
whole corpus, and those that are the rarest of their neighbourhood become
features. Short texts have small windows, long ones large windows, and texts in
between both, so that an edit which changes the length keeps common features.
Features fill a chain of Bloom filters in text order, a new filter for every 64.
Texts that share passages share features, and so filter bits, wherever the
passages stand.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import byte_values, mix, pieces, windows


class Scale(NamedTuple):
    """Windows of one size, and the texts, by bytes, that have them."""

    window: int
    neighbours: int
    #: Neighbourhoods a window must lead to be a feature.
    votes: int
    shortest: int
    longest: int

    @property
    def pairs(self) -> int:
        return self.window * (self.window - 1) // 2

    @property
    def gap(self) -> bytes:
        return bytes(self.neighbours + self.window)


SCALES = (Scale(8, 8, 2, 8, 256), Scale(32, 64, 16, 64, 1 << 62))
FEATURES_PER_FILTER = 64
FILTER_BITS = 1024
BITS_PER_FEATURE = 4
_PIECE_BYTES = 1 << 20
_LAST = (1 << 63) - 1


def equal_pairs(data: np.ndarray, window: int) -> np.ndarray:
    """Number of equal byte pairs in the window from each position on."""
    out = np.empty(max(len(data) - window + 1, 0), np.int32)
    step = 1 << 16
    for begin in range(0, len(out), step):
        part = data[begin : begin + step + window - 1]
        ahead, behind = np.zeros(len(part), np.uint8), np.zeros(len(part), np.uint8)
        for lag in range(1, window):
            same = part[:-lag] == part[lag:]
            ahead[:-lag] += same
            behind[lag:] += same
        # sliding on by one byte loses its pairs ahead and gains the new byte's pairs behind
        first = int(sum((part[:window][:-lag] == part[:window][lag:]).sum() for lag in range(1, window)))
        count = len(part) - window + 1
        change = behind[window:].astype(np.int32) - ahead[: count - 1]
        out[begin : begin + count] = np.concatenate(([first], first + np.cumsum(change)))
    return out


def _laid_out(texts: list[bytes], scale: Scale) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts of a scale in one buffer with gaps around them: which they are, where each begins, and how many windows it has."""
    chosen = np.array([i for i, t in enumerate(texts) if scale.shortest <= len(t) <= scale.longest], np.int64)
    sizes = np.array([len(texts[i]) for i in chosen], np.int64)
    begins = np.cumsum(sizes + len(scale.gap)) - sizes
    return np.frombuffer(scale.gap.join([b"", *(texts[i] for i in chosen), b""]), np.uint8), chosen, begins, sizes - scale.window + 1


def _positions(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)


def entropy_counts(texts: list[bytes], scale: Scale) -> np.ndarray:
    """How many windows have each number of equal pairs."""
    data, _, begins, counts = _laid_out(texts, scale)
    return np.bincount(equal_pairs(data, scale.window)[_positions(begins, counts)], minlength=scale.pairs + 1)


def improbable_windows(texts: list[bytes], scale: Scale, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and place in the text of each window that is the rarest of enough neighbourhoods.

    Neighbourhoods may begin before a text, so its first windows have as many as others.
    """
    data, chosen, begins, counts = _laid_out(texts, scale)
    valid = _positions(begins, counts)
    size = len(data)
    rank = np.full(size + scale.neighbours, scale.pairs + 1, np.int64)
    rank[valid] = rarity[equal_pairs(data, scale.window)[valid]]
    # the first of the rarest windows in each neighbourhood gets its vote
    lead = rank << 32 | np.arange(len(rank))
    reach = 1
    while reach < scale.neighbours:
        lead = np.minimum(lead[:-reach], lead[reach:])
        reach *= 2
    before = scale.neighbours - 1
    votes = np.bincount(lead[_positions(begins - before, counts + before)] & 0xFFFFFFFF, minlength=size)
    del rank, lead
    found = valid[votes[valid] >= scale.votes]
    text = np.searchsorted(begins, found, "right") - 1
    if len(found) == 0:
        return text, np.empty(0, np.uint64), found
    units = byte_values()[data[found[:, None] + np.arange(scale.window)]].ravel()
    return chosen[text], windows(units, scale.window)[:: scale.window], found - begins[text]


def digests(texts: list[bytes], rarity: list[np.ndarray]) -> list[np.ndarray]:
    """Chain of Bloom filters of each text, as rows of bytes; none for an empty text.

    ``rarity`` has the ranks of :func:`entropy_rarity` for each scale. A text
    shorter than the smallest window is one feature.
    """
    found = [improbable_windows(texts, scale, ranks) for scale, ranks in zip(SCALES, rarity)]
    text, hashes, place = (np.concatenate(columns) for columns in zip(*found))
    values = byte_values()
    # texts without a leading window are one feature
    bare = np.setdiff1d(np.flatnonzero([len(t) > 0 for t in texts]), text)
    whole = np.array([np.bitwise_xor.reduce(mix(values[np.frombuffer(texts[i], np.uint8)] + np.arange(len(texts[i]), dtype=np.uint64))) for i in bare.tolist()], np.uint64)
    text, hashes, place = np.append(text, bare), np.append(hashes, whole), np.append(place, np.zeros(len(bare), np.int64))
    order = np.lexsort((place, hashes, text))
    text, hashes, place = text[order], hashes[order], place[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes, place = text[new], hashes[new], place[new]
    order = np.lexsort((hashes, place, text))
    text, hashes = text[order], hashes[order]
    features = np.bincount(text, minlength=len(texts))
    filters = -(-features // FEATURES_PER_FILTER)
    number = np.arange(len(text)) - np.repeat(np.cumsum(features) - features, features)
    row = np.repeat(np.cumsum(filters) - filters, features) + number // FEATURES_PER_FILTER
    bits = np.zeros((filters.sum(), FILTER_BITS), bool)
    hashes = mix(hashes)
    for turn in range(BITS_PER_FEATURE):
        bits[row, (hashes >> np.uint64(16 * turn)) % np.uint64(FILTER_BITS)] = True
    return np.split(np.packbits(bits, axis=1), np.cumsum(filters)[:-1]) if texts else []


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared filter bits beyond chance, from 0 to 1; two empty texts are alike.

    Each filter of the shorter chain counts with its best match in the other.
    """
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    a, b = np.ascontiguousarray(a).view(np.uint64), np.ascontiguousarray(b).view(np.uint64)
    ones_a, ones_b = np.bitwise_count(a).sum(1, dtype=np.int64), np.bitwise_count(b).sum(1, dtype=np.int64)
    total = 0.0
    for row, ones in zip(a, ones_a):
        shared = np.bitwise_count(row & b).sum(1, dtype=np.int64)
        by_chance = ones * ones_b / FILTER_BITS
        most = np.minimum(ones, ones_b)
        total += ones * max(0.0, float(((shared - by_chance) / np.maximum(most - by_chance, 1e-9)).max()))
    return min(1.0, total / float(ones_a.sum()))


def entropy_rarity(docs: DataFrame) -> list[np.ndarray]:
    """For each scale, the rank of each number of equal pairs, the rarest in the whole corpus first."""

    def count(batches):
        totals = [np.zeros(scale.pairs + 1, np.int64) for scale in SCALES]
        for batch in pieces(batches, lambda b: b.column(0), _PIECE_BYTES):
            texts = [(t or "").encode() for t in batch.column(0).to_pylist()]
            for scale, total in zip(SCALES, totals):
                total += entropy_counts(texts, scale)
        for number, total in enumerate(totals):
            yield pa.RecordBatch.from_pydict({"scale": np.full(len(total), number), "pairs": np.arange(len(total)), "total": total})

    rows = docs.select("text").mapInArrow(count, "scale long, pairs long, total long").groupBy("scale", "pairs").agg(F.sum("total")).collect()
    totals = [np.zeros(scale.pairs + 1, np.int64) for scale in SCALES]
    for scale, pairs, number in rows:
        totals[scale][pairs] = number
    return [np.argsort(np.argsort(total, kind="stable"), kind="stable") for total in totals]


def with_successors(docs: DataFrame, rows_at_once: int = 20_000) -> tuple[DataFrame, int]:
    """``(range, ahead, id, text)``: ranges of ids, each with the first text of the next one marked ``ahead``.

    After the last range comes the first. Ranges are cut at approximate
    quantiles; only their borders pass through the driver.
    """
    spark = docs.sparkSession
    count = docs.count()
    ranges = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), count // rows_at_once)
    cuts = docs.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    splits = [-float("inf"), *(sorted({float(c) for c in cuts}) or [0.0]), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="as_double", outputCol="range")
    ranged = cut.transform(docs.withColumn("as_double", F.col("id").cast("double"))).withColumn("range", F.col("range").cast("int"))
    firsts = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.min("id")).collect())
    heads = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    before = spark.createDataFrame(heads, "id long, before int")
    targets = F.array(F.struct("range", F.lit(False).alias("ahead")), F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead")))
    return (
        ranged.join(F.broadcast(before), "id", "left")  # one row per range
        .select("id", "text", F.explode(F.filter(targets, lambda t: t["range"].isNotNull())).alias("to"))
        .select("to.range", "to.ahead", "id", "text"),
        ranges,
    )


def fingerprint_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, an edited form of it, and tell how alike they are.

    The edited text has its last quarter replaced by the beginning of the next
    text in ascending id order, after the last the first. Returns one row per
    input row: ``id_col``, ``n_chars``, ``edited`` (the text), ``fingerprint``
    and ``edited_fingerprint`` (the filters in hexadecimal digits),
    ``near_edited`` and ``near_next``, the likeness of the fingerprint to that
    of the edited and of the next text.

    Null texts are empty; an empty text has an empty fingerprint. A null id
    comes last, and rows with the same id follow each other by text. A single
    row is its own successor.
    """
    slim = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    rarity = entropy_rarity(slim)
    rows, ranges = with_successors(slim)

    def compute(batches):
        waiting = None  # the last row, until its successor is known
        for batch in pieces(batches, lambda b: b.column(3), _PIECE_BYTES):
            table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch])
            waiting = batch.slice(batch.num_rows - 1)
            texts = table["text"].to_pylist()
            prints = digests([t.encode() for t in texts], rarity)
            own = np.flatnonzero(~table["ahead"].to_numpy()[:-1]).tolist()
            edited = []
            for i in own:
                cut = len(texts[i]) // 4
                edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
            edited_prints = digests([t.encode() for t in edited], rarity)
            yield pa.RecordBatch.from_arrays(
                [
                    table["id"].take(own).combine_chunks(),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array(edited, pa.string()),
                    pa.array([prints[i].tobytes().hex() for i in own], pa.string()),
                    pa.array([p.tobytes().hex() for p in edited_prints], pa.string()),
                    pa.array([likeness(prints[i], p) for i, p in zip(own, edited_prints)], pa.float64()),
                    pa.array([likeness(prints[i], prints[i + 1]) for i in own], pa.float64()),
                ],
                ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return (
        rows.repartition(ranges, "range")
        .sortWithinPartitions("range", "ahead", "id", "text")
        .mapInArrow(
            compute,
            "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        )
        .withColumn("id", F.when(F.col("id") != _LAST, F.col("id")))
        .withColumnRenamed("id", id_col)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and how well it survives an edit of the last quarter."""
    found = fingerprint_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
