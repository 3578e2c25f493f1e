"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints are sorted into tiles by the population counts of their segments.
Flipping a bit changes one count by one, so fingerprints within the radius lie
in tiles whose counts differ by no more than the radius in total; all other
pairs of tiles are skipped. The remaining pairs are compared bit by bit with
NumPy. A tile passes on a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import SPACES, joined, lower_ascii, pieces, split_words, text_buffer, word_table
from ledgerlens.workspace import cut_lineage

#: Most fingerprints of one side compared in a task at once.
TILE_ROWS = 4096
_LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many hashes of each run have each of the 64 bits set."""
    counts = np.empty((len(begins), 64), np.int64)
    # byte counters hold up to 255 hashes, so runs are summed in pieces
    length = np.diff(np.append(begins, len(hashes)))
    pieces = -(-length // 255)
    first = np.cumsum(pieces) - pieces
    piece = np.repeat(begins, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, piece)
        counts[:, bit::8] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first)
    return counts


def text_fingerprints(column: pa.ChunkedArray | pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text over its word shingles."""
    data, offsets = text_buffer(column)
    data = lower_ascii(data)
    words = split_words(data, offsets, word_table(SPACES))
    data, offsets = joined(data, offsets, words, np.ones(len(words.hash), bool))
    out = np.zeros(len(offsets) - 1, np.uint64)
    if len(words.hash) == 0:
        return out
    length = words.end - words.start
    new_text = np.concatenate(([True], words.text[1:] != words.text[:-1]))
    start = np.cumsum(length + ~new_text) - length
    end = start + length
    texts, first = np.unique(words.text, return_index=True)
    last = np.append(first[1:], len(start)) - 1
    whole = np.arange(len(start)) + shingle - 1 <= np.repeat(last, last - first + 1)
    whole[first] = True  # a text of fewer words is one shingle
    at = np.flatnonzero(whole)
    to = np.minimum(at + shingle - 1, last[np.searchsorted(texts, words.text[at])])
    view, digest = memoryview(data.tobytes()), xxhash.xxh64_intdigest
    hashes = np.array([digest(view[a:b], 42) for a, b in zip(start[at].tolist(), end[to].tolist())], np.uint64)
    begins = np.searchsorted(words.text[at], texts)
    total = np.diff(np.append(begins, len(hashes)))
    majority = _bit_counts(hashes, begins) * 2 > total[:, None]
    out[texts] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def with_fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, fingerprint)`` per row, the fingerprint as a signed 64-bit number."""

    def compute(batches):
        for batch in pieces(batches, lambda b: b.column(1)):
            prints = text_fingerprints(batch.column(1), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["id", "fingerprint"])

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(compute, "id long, fingerprint long")


def _near_offsets(segments: int, radius: int) -> list[list[int]]:
    """Steps between tiles whose segment counts differ by at most the radius in total; one of each opposite pair."""
    steps = [[0] * segments]
    for size in range(1, radius + 1):
        for places in itertools.combinations_with_replacement(range(segments), size):
            for signs in itertools.product((-1, 1), repeat=len(set(places))):
                step = [0] * segments
                for place, sign in zip(sorted(set(places)), signs):
                    step[place] = sign * places.count(place)
                steps.append(step)
    return [s for s in steps if s >= [0] * segments]


def _forest(left: np.ndarray, right: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every linked node to the smallest of its group."""
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(label)))
    return nodes[moved], nodes[label[moved]]


def fingerprint_links(prints: DataFrame, radius: int, segments: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join all ``(node, fingerprint)`` rows within the radius, directly or through others.

    More segments make smaller tiles and more copies of each fingerprint.
    """
    bits = 64 // segments
    mask = (1 << bits) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", bits * i).bitwiseAND(F.lit(mask))) for i in range(segments)]
    prints = prints.withColumn("counts", F.array(*counts))
    # a crowded tile is cut into parts, and its visitors are sent to every part
    crowded = (
        prints.groupBy("counts").count().where(F.col("count") > TILE_ROWS)
        .select(F.col("counts").alias("tile"), F.ceil(F.col("count") / TILE_ROWS).alias("parts"))
    )
    steps = F.array(*(F.array(*map(F.lit, s)) for s in _near_offsets(segments, radius)))
    visits = prints.select(
        "node", "fingerprint", F.explode(steps).alias("step"), "counts"
    ).select(
        "node", "fingerprint",
        F.expr("exists(step, s -> s != 0)").alias("foreign"),
        F.zip_with("counts", "step", lambda c, s: c + s).alias("tile"),
    )
    own = F.pmod(F.xxhash64("node", "fingerprint"), F.col("parts"))
    placed = (
        visits.join(crowded, "tile", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("home", F.when(F.col("foreign"), F.lit(-1)).otherwise(own))
        .select("tile", "node", "fingerprint", "home", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .where("home <= part")  # parts of one tile meet once
    )

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        node, bits_of = rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        home = np.flatnonzero(rows["home"].to_numpy() == key[1].as_py())
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a in range(0, len(node) if len(home) else 0, 256):
            differing = np.bitwise_count(bits_of[a : a + 256, None] ^ bits_of[None, home])
            i, j = np.nonzero(differing <= radius)
            apart = i + a != home[j]
            left.append(i[apart] + a)
            right.append(home[j[apart]])
        order = np.argsort(node)
        rank = np.empty(len(node), np.int64)
        rank[order] = np.arange(len(node))
        a, b = _forest(rank[np.concatenate(left)], rank[np.concatenate(right)], node[order])
        return pa.table({"a": a, "b": b})

    return placed.groupBy("tile", "part").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, segments: int = 4,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``radius`` bits, directly or through others.

    Texts are lower-cased (A-Z) and cut at ASCII white space; shingles of
    ``shingle`` words count as often as they occur. Returns one row per input
    row: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of the group. ``segments`` changes only the cost: 4 suits up to
    some ten million different fingerprints, 8 suits billions.

    A text with fewer words is one shingle. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Rows with a null id get a
    fingerprint; their component is the smallest id they reach, or null if the
    group has no other row. Repeated rows stay and share a component.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    # a fingerprint is a node of its own; its smallest id comes back at the end
    links = fingerprint_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), radius, segments)
    groups = connected_components(links)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id; columns as they are.

    Rows that share an id are one document and stay or go together. Rows
    without an id always stay.
    """
    groups = near_duplicate_groups(docs, shingle, radius, id_col=id_col, text_col=text_col)
    return docs.join(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), id_col, "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, radius=2)
