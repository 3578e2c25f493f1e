"""Removing long word passages that an earlier document already holds.

Any passage of ``window`` words that two documents share also shares a shorter
anchor at a position of a difference cover in both, whatever its alignment. So
only anchors are compared across the corpus at first. Where an anchor repeats,
the windows around it are extended to full length and traced to the first
document that holds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.anchors import is_anchor, period_for
from ledgerlens.llm.blocks import MESSAGE, answer_repeated, ask_repeated, cut, in_blocks, messages, told
from ledgerlens.llm.words import SPACES, covered, joined, mix, split_words, text_buffer, windows, word_table

LAST = np.iinfo(np.int64).max


def _read(table: pa.Table):
    data, offsets = text_buffer(table["text"])
    return data, offsets, split_words(data, offsets, word_table(SPACES))


def _whole(words, length: int) -> np.ndarray:
    """Positions whose window of ``length`` words ends in the same text."""
    fits = np.zeros(len(words.text), bool)
    if len(fits) >= length:
        fits[: len(fits) - length + 1] = words.text[: len(fits) - length + 1] == words.text[length - 1 :]
    return np.flatnonzero(fits)


def _anchors(words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a block."""
    period = period_for(window)
    length = window - max(period, 1) + 1
    at = _whole(words, length)
    first_word = np.searchsorted(words.text, words.text[at])
    at = at[is_anchor(at - first_word, period)]
    return at, windows(words.hash, length)[at]


def _buckets(digests: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(digests ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(buckets)).astype(np.int64)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts in a document with a smaller id.

    Words are runs without ASCII white space, compared unchanged. Windows are
    judged on the input, not on what is left of it. Returns one row per input
    row: ``id_col``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by one space.

    A null text has no words. Texts shorter than the window keep all words. A
    null id counts as the largest. Rows with the same id, repeated rows
    included, are one document and do not remove each other's words. Other
    columns are ignored.
    """
    blocks, buckets = in_blocks(docs, id_col, text_col)
    period = max(period_for(window), 1)

    def ask_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return ask_repeated(key[0].as_py(), _anchors(_read(table)[2], window)[1], buckets)

    def ask_first(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        words = _read(table)[2]
        at, hashes = _anchors(words, window)
        near = np.zeros(len(words.hash), bool)
        near[at[told(hashes, replies, buckets)]] = True
        near = covered(near[::-1], period)[::-1]
        starts = _whole(words, window)
        starts = starts[near[starts]]
        digests = windows(words.hash, window)[starts]
        ids = table["id"].fill_null(LAST).to_numpy()[words.text[starts]]
        order = np.lexsort((ids, digests))
        digests, ids = digests[order], ids[order]
        edge = np.ones(len(digests) + 1, bool)
        edge[1:-1] = digests[1:] != digests[:-1]
        keep = edge[:-1] | edge[1:] & (ids != ids[np.maximum.accumulate(np.where(edge[:-1], np.arange(len(ids)), 0))])
        digests, ids = digests[keep], ids[keep]
        bucket = _buckets(digests, buckets)
        order = np.argsort(bucket, kind="stable")
        names, cuts = cut(bucket[order])
        pieces = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return messages(names, [key[0].as_py()] * len(names), [digests[p] for p in pieces], [ids[p] for p in pieces])

    def answer_first(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        ids = [np.frombuffer(k, np.int64) for k in table["extra"].to_pylist()]
        distinct, group = np.unique(np.concatenate(keys), return_inverse=True)
        first = np.full(len(distinct), LAST)
        np.minimum.at(first, group, np.concatenate(ids))
        first = np.split(first[group], np.cumsum([len(k) for k in keys])[:-1])
        later = [f < i for f, i in zip(first, ids)]
        some = [i for i, flags in enumerate(later) if flags.any()]
        blocks_asking = table["block"].to_pylist()
        return messages(
            [table["bucket"][0].as_py()] * len(some),
            [blocks_asking[i] for i in some],
            [keys[i][later[i]] for i in some],
            [first[i][later[i]] for i in some],
        )

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets, words = _read(table)
        known = np.frombuffer(b"".join(replies["keys"].to_pylist()), np.uint64)
        first = np.frombuffer(b"".join(replies["extra"].to_pylist()), np.int64)
        begins = np.zeros(len(words.hash), bool)
        if len(known):
            order = np.argsort(known)
            known, first = known[order], first[order]
            starts = _whole(words, window)
            digests = windows(words.hash, window)[starts]
            at = np.minimum(np.searchsorted(known, digests), len(known) - 1)
            ids = table["id"].fill_null(LAST).to_numpy()[words.text[starts]]
            begins[starts[(known[at] == digests) & (first[at] < ids)]] = True
        gone = covered(begins, window)
        kept, kept_offsets = joined(data, offsets, words, ~gone)
        count = lambda texts: np.bincount(texts, minlength=table.num_rows)
        return pa.table(
            {
                "id": table["id"],
                "n_words": count(words.text),
                "n_removed": count(words.text[gone]),
                "text": pa.LargeStringArray.from_buffers(
                    table.num_rows, pa.py_buffer(kept_offsets.astype(np.int64)), pa.py_buffer(kept)
                ).cast(pa.string()),
            }
        )

    texts = blocks.groupBy("block")
    repeated = texts.applyInArrow(ask_anchors, MESSAGE).groupBy("bucket").applyInArrow(answer_repeated(np.uint32), MESSAGE)
    first = (
        texts.cogroup(repeated.groupBy("block"))
        .applyInArrow(ask_first, MESSAGE)
        .groupBy("bucket")
        .applyInArrow(answer_first, MESSAGE)
    )
    return (
        texts.cogroup(first.groupBy("block"))
        .applyInArrow(remove, "id long, n_words long, n_removed long, text string")
        .withColumnRenamed("id", id_col)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 13-word passages of earlier documents, as counts and a digest of the kept words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
