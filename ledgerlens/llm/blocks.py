"""Comparing all passages of a corpus without moving one row per passage.

Documents are dealt into blocks of a few megabytes by a hash of the whole row,
so copies, long texts and busy sources spread evenly. A block hashes its
passages with NumPy and sends each hash, at most twice, to the bucket that owns
it. A bucket sorts its hashes and tells every block which of them it shares
with others. Messages are packed arrays, and a passage that half the corpus
repeats costs one entry per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
MESSAGE = "bucket long, block long, keys binary, extra binary"


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``(block, id, text)`` rows and the number of blocks, which grows with the bytes of text."""
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    total = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(least, math.ceil(total / block_bytes))
    return slim.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block"), "id", "text"), blocks


def messages(bucket, block, keys: list[np.ndarray], extra: list[np.ndarray] | None = None) -> pa.Table:
    """One row per bucket or block addressed."""
    binary = [k.tobytes() for k in keys]
    return pa.table(
        {
            "bucket": pa.array(bucket, pa.int64()),
            "block": pa.array(block, pa.int64()),
            "keys": pa.array(binary, pa.binary()),
            "extra": pa.array([e.tobytes() for e in extra] if extra else [b""] * len(binary), pa.binary()),
        }
    )


def first_two(ordered: np.ndarray) -> np.ndarray:
    """A sorted array without third and later copies: enough to tell repeats from singles."""
    keep = np.ones(len(ordered), bool)
    keep[2:] = ordered[2:] != ordered[:-2]
    return ordered[keep]


def cut(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted bucket column and where each begins (and the end)."""
    begins = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1]))) if len(buckets) else np.empty(0, int)
    return buckets[begins], np.append(begins, len(buckets))


def places(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket number and 32 key bits of each hash in one 64-bit value.

    A bucket holds a bounded number of keys, so the odds that two passages
    meet by chance stay the same at every corpus size.
    """
    low = np.uint64(0xFFFFFFFF)
    return ((hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (hashes & low)


def ask_repeated(block: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """Ask the buckets which of these passages the corpus holds more than once."""
    keys = first_two(np.sort(places(hashes, buckets)))
    names, at = cut((keys >> np.uint64(32)).astype(np.int64))
    low = keys.astype(np.uint32)
    return messages(names, [block] * len(names), [low[a:b] for a, b in zip(at[:-1], at[1:])])


def answer_repeated(kind: type) -> callable:
    """Bucket function: return to each block those of its keys that occur at least twice."""

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, kind) for k in table["keys"].to_pylist()]
        keys = np.concatenate(parts)
        order = np.argsort(keys)
        ordered = keys[order]
        same = ordered[1:] == ordered[:-1]
        repeated = np.zeros(len(keys), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        flags = np.split(repeated, np.cumsum([len(p) for p in parts])[:-1])
        found = [np.unique(p[f]) for p, f in zip(parts, flags)]
        some = [i for i, f in enumerate(found) if len(f)]
        blocks = table["block"].to_pylist()
        return messages([table["bucket"][0].as_py()] * len(some), [blocks[i] for i in some], [found[i] for i in some])

    return answer


def told(hashes: np.ndarray, replies: pa.Table, buckets: int) -> np.ndarray:
    """Which of a block's passages the buckets called repeated."""
    known = [
        np.frombuffer(k, np.uint32).astype(np.uint64) | (np.uint64(b) << np.uint64(32))
        for b, k in zip(replies["bucket"].to_pylist(), replies["keys"].to_pylist())
    ]
    if not known:
        return np.zeros(len(hashes), bool)
    return member(places(hashes, buckets), np.sort(np.concatenate(known)))


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values a sorted array holds."""
    if len(ordered) == 0:
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values
