"""Documents that share most of their word shingles, found by MinHash and odd sketches.

The smallest hashes of a text's shingles under many hash functions are its
MinHash samples. Bands of them bring similar texts together; folded into a
bitmap of parities, the odd sketch, they tell how similar two texts are: every
differing sample flips two bits. Sketches within the expected error of the
threshold make candidates, and candidates are confirmed on their full sets.

Neither step passes on all pairs of a group: it returns links that join the
same documents, and large groups are cut into parts that meet pairwise.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import SPACES, lower_ascii, mix, pieces, split_words, text_buffer, windows, word_table
from ledgerlens.workspace import cut_lineage

#: Bands of samples. At similarity 0.85 all 32 bands miss a pair once in ten billion times.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Documents and bytes of shingle hashes of a group compared in one task; a document counts as 2 KB at least.
PART_DOCS = 4096
PART_BYTES = 8 << 20


@functools.cache
def _multipliers() -> np.ndarray:
    """Odd factors, one hash function for each sample."""
    return mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.ChunkedArray | pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, text by text, and the offsets between them.

    A text of fewer words is one shingle, a text without words has none.
    """
    data, offsets = text_buffer(column)
    words = split_words(lower_ascii(data), offsets, word_table(SPACES))
    count = np.bincount(words.text, minlength=len(offsets) - 1)
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for size in range(1, shingle + 1):
        own = windows(words.hash, size)
        first, last = words.text[: len(own)], words.text[size - 1 :]
        whole = first == last if size == shingle else (first == last) & (count[first] == size)
        hashes.append(own[whole])
        owners.append(first[whole])
    hash_of, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hash_of, owner))
    hash_of, owner = hash_of[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hash_of[1:] != hash_of[:-1]) | (owner[1:] != owner[:-1])
    return hash_of[new], np.concatenate(([0], np.cumsum(np.bincount(owner[new], minlength=len(count)))))


def min_hashes(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The samples of each non-empty set, one row a set."""
    samples = np.empty((len(begins), SAMPLES), np.uint64)
    product = np.empty_like(hashes)
    for i, factor in enumerate(_multipliers()):
        np.multiply(hashes, factor, out=product)
        samples[:, i] = np.minimum.reduceat(product, begins)
    return samples


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(samples), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * _multipliers()[row] + samples[:, row::ROWS])
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps in which each sample flips the bit it hashes to."""
    bit = mix(samples ^ _multipliers()) % np.uint64(SKETCH_BITS)
    place = bit.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = (np.bincount(place.ravel(), minlength=len(samples) * SKETCH_BITS) & 1).astype(bool)
    return np.packbits(odd.reshape(-1, SKETCH_BITS), axis=1)


def most_differing_bits(percent: int) -> int:
    """Bits in which sketches of sets at the threshold differ, plus six standard deviations."""
    apart = 1 - percent / 100
    flips = 2 * SAMPLES * apart
    fade = math.exp(-2 * flips / SKETCH_BITS)
    expected = SKETCH_BITS * (1 - fade) / 2
    from_samples = 4 * SAMPLES * apart * (1 - apart) * fade**2
    from_bits = SKETCH_BITS * (1 - fade**2) / 4 - flips * fade**2
    return math.ceil(expected + 6 * math.sqrt(from_samples + max(from_bits, 0)))


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray], side: np.ndarray | None = None) -> tuple[list[int], list[int]]:
    """Links that join all near members, directly or through others.

    ``near(i, others)`` flags those of ``others`` near to ``i``. With ``side``
    only members of different sides are compared.
    """
    label, left, right = np.arange(count), [], []
    for i in range(count - 1):
        others = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        if side is not None:
            others = others[side[others] != side[i]]
        if len(others) == 0:
            continue
        found = others[near(i, others)]
        groups, first = np.unique(label[found], return_index=True)
        if len(groups):
            label[np.isin(label, groups)] = label[i]
            left += [i] * len(groups)
            right += found[first].tolist()
    return left, right


def _in_parts(members: DataFrame, group: str, parts: Column) -> DataFrame:
    """Members with the pairs of parts, ``low`` and ``high``, in which they meet the rest of their group."""
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    spread = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
    return spread.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")


def _links(node: np.ndarray, own: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray], apart: bool) -> pa.Table:
    left, right = spanning_links(len(node), near, own if apart else None)
    return pa.table({"a": pa.array(node[left], pa.int64()), "b": pa.array(node[right], pa.int64())})


def candidate_links(prints: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all nodes with a common band whose sketches allow the similarity."""
    keyed = prints.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(
        F.count("*").alias("members"), F.min("node").alias("a"), F.max("node").alias("b"),
        F.bit_xor(F.xxhash64("node")).alias("all"),
    ).where("a < b")
    # similar documents share many bands; one for each set of members is enough
    shared = cut_lineage(shared.groupBy("members", "a", "b", "all").agg(F.min("key").alias("key")))
    crowded = shared.where("members > 2").select("key", F.ceil(F.col("members") / PART_DOCS).alias("parts"))
    members = keyed.join(crowded, "key").join(prints.select("node", "sketch"), "node")
    most = most_differing_bits(percent)

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(rows.num_rows, -1)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            return np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1) <= most

        return _links(rows["node"].to_numpy(), rows["own"].to_numpy(), near, key[1] != key[2])

    met = _in_parts(members, "key", F.col("parts")).select("key", "low", "high", "own", "node", "sketch")
    found = met.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")
    return found.unionAll(shared.where("members = 2").select("a", "b"))


def confirmed_links(texts: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that join all nodes of a candidate group whose full shingle sets are similar enough.

    ``texts`` has ``(node, text)``, ``groups`` ``(node, component, shingles)``.
    """
    weight = F.greatest(F.col("shingles") * 8, F.lit(PART_BYTES // PART_DOCS))
    sizes = groups.groupBy("component").agg(F.ceil(F.sum(weight) / PART_BYTES).alias("parts"))
    members = _in_parts(groups.join(sizes, "component"), "component", F.col("parts"))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        hashes, offsets = shingle_sets(rows["text"], shingle)
        size = np.diff(offsets)
        known, number = np.unique(hashes, return_inverse=True)
        marked = np.zeros(len(known), bool)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            fitting = 100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i])
            if not fitting.any():
                return fitting
            own = number[offsets[i] : offsets[i + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[number], offsets[:-1], dtype=np.int64)[others]
            marked[own] = False
            return fitting & (100 * common >= percent * (size[others] + size[i] - common))

        return _links(rows["node"].to_numpy(), rows["own"].to_numpy(), near, key[1] != key[2])

    met = members.join(texts, "node").select("component", "low", "high", "own", "node", "text")
    return met.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def similar_groups(
    docs: DataFrame, shingle: int = 3, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``percent`` / 100, directly or through others.

    Texts are lower-cased (A-Z) and cut at ASCII white space. Returns one row
    per input row: ``id_col``, ``n_shingles`` (distinct ones) and
    ``component_id``, the smallest id of the group. Other columns of ``docs``
    are not read. An empty table gives no rows.

    A text with fewer words is one shingle. Null, empty and blank texts have
    none and stay alone. Repeated rows stay and share a group; rows that share
    an id but not a text share the links of both. Rows without an id are
    linked with nothing and have no group. Very long texts are compared whole;
    a task must hold one of them. A group of many different near copies is
    compared in parts, at a cost that grows with the square of their number.
    """
    slim = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
    ).withColumn("digest", F.md5(F.coalesce("text", F.lit("")).cast("binary")))

    def sketch(batches):
        for batch in pieces(batches, lambda b: b.column(1)):
            hashes, offsets = shingle_sets(batch.column(1), shingle)
            size = np.diff(offsets)
            some = np.flatnonzero(size)
            keys, sketches = [None] * len(size), [None] * len(size)
            if len(some):
                samples = min_hashes(hashes, offsets[some])
                for i, own_keys, own_sketch in zip(some.tolist(), band_keys(samples), odd_sketches(samples)):
                    keys[i], sketches[i] = own_keys, own_sketch.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(size, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["id", "digest", "shingles", "keys", "sketch"],
            )

    rows = cut_lineage(slim.mapInArrow(sketch, "id long, digest string, shingles long, keys array<long>, sketch binary"))
    # equal texts are one node, named by their smallest id
    prints = rows.where("id is not null and shingles > 0").groupBy("digest").agg(
        F.min("id").alias("node"), *(F.any_value(c).alias(c) for c in ("shingles", "keys", "sketch"))
    )
    prints = cut_lineage(prints)

    candidates = connected_components(candidate_links(prints, percent))
    groups = candidates.join(prints.groupBy("node").agg(F.max("shingles").alias("shingles")), "node")
    links = confirmed_links(slim.select(F.col("id").alias("node"), "text").where("node is not null"), groups, shingle, percent)
    similar = connected_components(links)
    named = prints.join(similar, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("shingles").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by three-word shingles at a similarity of 0.85; the smallest id of a group is kept."""
    groups = similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
