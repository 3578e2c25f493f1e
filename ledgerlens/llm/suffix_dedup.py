"""Removing byte strings that occur more than once, by sorting suffixes one bucket at a time.

The windows at the positions of a difference cover are named first, short enough
to fit into any match wherever it starts. A suffix with no repeated cover window
nearby cannot begin a long match and never enters the sort, nor does one whose
head, its first ``length`` bytes, has a digest of its own: a phrase that half the
corpus embeds in other words fills no bucket. Of texts that are equal as a whole
only one takes part, the rest are repeated from end to end.

The other suffixes go to the bucket that the least window name in their head
points to. Neighbours mostly share it, so text travels in pieces of a few hundred
bytes, and equal pieces are joined on the way.
Each bucket is sorted alone: by the first bytes, and where those tie by the ranks
of its own cover sample. Neighbours whose heads are equal byte by byte begin a
repeated string. Memory is bounded by one bucket or one block of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.anchors import is_anchor, period_for
from ledgerlens.llm.blocks import MESSAGE, answer_repeated, ask_repeated, in_blocks, messages, told
from ledgerlens.llm.words import byte_values, covered, mix, text_buffer, windows
from ledgerlens.workspace import cut_lineage, run_folder

CHUNK = 1 << 17
#: Buckets for each block of texts; a suffix brings about four bytes of text to its bucket.
BUCKETS_A_BLOCK = 4
#: Period of the cover sample inside a bucket; suffixes are sorted by this many bytes before ranks decide.
SORTED_BYTES = 31
PIECES = "block long, bucket long, piece binary, copies long, places binary"
#: Bucket numbers of messages to a block: texts held twice, there for the first time or not, repeated pieces,
#: and, from OWN down by block, its own suffixes.
FIRST, COPY, PIECE, OWN = -1, -2, -3, -4


def _cover_names(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the cover sample and the names its windows are ranked by."""
    period = period_for(length)
    size = length - max(period, 1) + 1
    found, names = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for begin in range(0, len(data), CHUNK):
        at = np.arange(begin, min(begin + CHUNK, len(data) - size + 1))
        text = np.searchsorted(offsets, [begin, begin + CHUNK], "right")
        near = offsets[text[0] - 1 : text[1] + 1]
        own = np.repeat(np.arange(len(near) - 1), np.diff(np.clip(near, begin, begin + max(len(at), 0))))
        at = at[is_anchor(at - near[own], period) & (at + size <= near[own + 1])]
        if len(at):
            found.append(at)
            names.append(windows(byte_values()[data[begin : begin + CHUNK + size - 1]], size)[at - begin])
    return np.concatenate(found), np.concatenate(names)


def _runs(flags: np.ndarray) -> np.ndarray:
    """Begin and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges.reshape(-1, 2)


def _heads(data: np.ndarray, runs: np.ndarray, length: int) -> np.ndarray:
    """Digest of the ``length`` bytes from every position of the runs on."""
    parts = [np.empty(0, np.uint64)]
    for begin, end in runs:
        for a in range(begin, end, CHUNK):
            parts.append(mix(windows(byte_values()[data[a : min(a + CHUNK, end) + length - 1]], length).copy()))
    return np.concatenate(parts)


def _least(names: np.ndarray, count: int) -> np.ndarray:
    """The least of the ``count`` names from each position on."""
    size = 1
    while size * 2 <= count:
        names = np.minimum(names[:-size], names[size:])
        size *= 2
    rest = count - size
    return np.minimum(names[:-rest], names[rest:]) if rest else names


def _cut_pieces(data: np.ndarray, runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and number of suffixes of each piece, at most ``length``, and the name that its heads share."""
    size = length - max(period_for(length), 1) + 1
    begins, counts, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for begin, end in runs:
        for a in range(begin, end, CHUNK):
            b = min(a + CHUNK, end)
            owner = _least(mix(windows(byte_values()[data[a : b + length - 1]], size).copy()), length - size + 1)
            border = np.concatenate(([0], np.flatnonzero(owner[1:] != owner[:-1]) + 1, [b - a]))
            parts = -(-np.diff(border) // length)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first = np.repeat(border[:-1], parts) + nth * length
            begins.append(a + first)
            counts.append(np.minimum(np.repeat(border[1:], parts) - first, length))
            owners.append(owner[first])
    return np.concatenate(begins), np.concatenate(counts), np.concatenate(owners)


def _sample_ranks(words: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Rank of the suffix at each cover position by its first ``depth`` bytes, found by doubling."""
    at = np.flatnonzero(is_anchor(np.arange(size), SORTED_BYTES))
    ranks = np.zeros(size + depth + SORTED_BYTES, np.int64)
    order, new = _by_first_bytes(words, at)
    ranks[at[order]] = np.cumsum(new)
    known = SORTED_BYTES
    while known < depth and not new.all():
        keys = ranks[at] * (len(at) + 1) + ranks[at + known]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        ranks[at[order]] = np.cumsum(new)
        known *= 2
    return ranks


def _by_first_bytes(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of suffixes by their first bytes, and which of them differ there from the one before."""
    keys = [words[at + k].astype(np.uint64) for k in range(0, SORTED_BYTES, 8)]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(at), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    return order, new


def _settle_ties(suffixes: np.ndarray, new: np.ndarray, ranks: np.ndarray) -> None:
    """Sort every run of tied suffixes in place, merging ever longer sorted parts of all runs at once.

    Two suffixes reach positions of the cover after the same few bytes, and the ranks there decide.
    """
    residues = np.arange(SORTED_BYTES)
    anchored = is_anchor(residues[:, None] + residues, SORTED_BYTES)  # by residue and step
    step = np.argmax(anchored[:, None] & anchored[None], axis=2)

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = step[a % SORTED_BYTES, b % SORTED_BYTES]
        return ranks[a + steps] < ranks[b + steps]

    border = np.append(np.flatnonzero(new), len(new))
    sizes = np.diff(border)
    first, last = np.repeat(border[:-1], sizes), np.repeat(border[1:], sizes)
    at, width = np.arange(len(new)), 1
    while True:
        tied = last - first > width
        at, first, last = at[tied], first[tied], last[tied]
        if not len(at):
            return
        part, place = np.divmod(at - first, width)
        other = np.minimum(first + (part ^ 1) * width, last)
        low, high, own = other.copy(), np.minimum(other + width, last), suffixes[at]
        searching = np.flatnonzero(low < high)
        while len(searching):
            middle = (low[searching] + high[searching]) // 2
            earlier = before(suffixes[middle], own[searching])
            low[searching[earlier]] = middle[earlier] + 1
            high[searching[~earlier]] = middle[~earlier]
            searching = searching[low[searching] < high[searching]]
        suffixes[first + (part & ~1) * width + place + low - other] = own
        width *= 2


def repeated_in_pieces(pieces: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Sort the suffixes of distinct UTF-8 pieces; runs of suffixes in each whose heads occur twice.

    A piece of ``n + length - 1`` bytes has ``n`` suffixes; all of them are repeated if it has several copies.
    """
    # A byte that UTF-8 never uses and the piece's number end each piece, so no two suffixes are equal.
    ends = (np.arange(len(pieces))[:, None] >> np.arange(42, -1, -7) & 127).astype(np.uint8)
    text = b"".join(part for piece, end in zip(pieces, ends) for part in (piece, b"\xff", end.tobytes()))
    sizes = np.array([len(p) for p in pieces]) + 8
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(text + bytes(length + 2 * SORTED_BYTES), np.uint8)
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))

    counts = sizes - 8 - length + 1
    suffixes = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    order, new = _by_first_bytes(words, suffixes)
    suffixes = suffixes[order]
    _settle_ties(suffixes, new, _sample_ranks(words, len(text), int(sizes.max()) + 8))

    same = np.arange(1, len(suffixes))
    for k in range(0, length, 8):
        unit, k = (words, min(k, length - 8)) if length >= 8 else (data, k)
        for j in [k] if length >= 8 else range(length):
            same = same[unit[suffixes[same] + j] == unit[suffixes[same - 1] + j]]
    repeated = np.zeros(len(text), bool)
    repeated[suffixes[same]] = repeated[suffixes[same - 1]] = True
    for piece in np.flatnonzero(copies > 1):
        repeated[begins[piece] : begins[piece] + counts[piece]] = True
    runs = _runs(repeated)
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    return np.split(runs - begins[owner, None], np.searchsorted(owner, np.arange(1, len(pieces))))


def _copies(blocks: DataFrame, length: int) -> DataFrame:
    """Tell each block which of its texts the corpus holds twice, and whether that block has it first."""
    held = blocks.where(F.octet_length("text") >= length).groupBy("body", "block").count()
    twice = held.groupBy("body").agg(F.sum("count").alias("texts"), F.min("block").alias("first")).where("texts > 1")
    kind = F.when(F.col("block") == F.col("first"), FIRST).otherwise(COPY).cast("long")
    return cut_lineage(
        held.join(cut_lineage(twice), "body").select(
            kind.alias("bucket"), "block", F.col("body").cast("binary").alias("keys"), F.lit(b"").alias("extra")
        )
    )


def _split(table: pa.Table, replies: pa.Table) -> tuple[pa.Table, pa.Table, pa.Table]:
    """A block's texts without those that another block has first, the latter, and the replies of buckets.

    Shuffles deliver rows in any order, so texts are sorted before they are counted through.
    """
    table = table.sort_by([("id", "ascending"), ("body", "ascending")])
    elsewhere = replies.filter(pc.equal(replies["bucket"], COPY))["keys"].cast(pa.string()).combine_chunks()
    copy = pc.is_in(table["body"], value_set=elsewhere)
    return table.filter(pc.invert(copy)), table.filter(copy), replies.filter(pc.invert(pc.is_in(replies["bucket"], value_set=pa.array([FIRST, COPY], pa.int64()))))


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts anywhere else.

    Texts are compared as UTF-8 bytes, strings never cross texts, and another
    start in the same text counts. All copies go, the first included; strings
    are judged on the input, not on what is left. Returns one row per input
    row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes, which may cut a character in two.

    A null or empty text has no bytes; a text below ``length`` stays whole.
    Repeated rows and repeated or null ids are texts of their own, so they
    remove each other. Other columns are ignored.
    """
    blocks, buckets = in_blocks(docs, id_col, text_col)
    blocks = blocks.withColumn("body", F.md5(F.col("text").cast("binary")))
    period = max(period_for(length), 1)

    def ask_cover(key: tuple[pa.Scalar, ...], table: pa.Table, copies: pa.Table) -> pa.Table:
        single, _, _ = _split(table, copies)
        return ask_repeated(key[0].as_py(), _cover_names(*text_buffer(single["text"]), length)[1], buckets)

    def ask_heads(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        block = key[0].as_py()
        single, _, names = _split(table, replies)
        data, offsets = text_buffer(single["text"])
        at, own = _cover_names(data, offsets, length)
        suffix = np.zeros(len(data), bool)
        suffix[at[told(own, names, buckets)]] = True
        suffix = np.ascontiguousarray(covered(suffix[::-1], period)[::-1])
        for end in offsets[1:]:  # heads end with their text
            suffix[max(end - length + 1, 0) : end] = False
        runs = _runs(suffix)
        own = messages([OWN - block], [block], [np.empty(0, np.uint32)], [runs.astype(np.int64)])
        return pa.concat_tables([ask_repeated(block, _heads(data, runs, length), buckets), own])

    def answer_heads(table: pa.Table) -> pa.Table:
        return table if table["bucket"][0].as_py() <= OWN else answer_repeated(np.uint32)(table)

    def cut_pieces(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        single, _, heads = _split(table, replies)
        data, _ = text_buffer(single["text"])
        own = pc.less_equal(heads["bucket"], OWN)
        runs = np.frombuffer(b"".join(heads.filter(own)["extra"].to_pylist()), np.int64).reshape(-1, 2)
        suffix = np.zeros(len(data), bool)
        entering = told(_heads(data, runs, length), heads.filter(pc.invert(own)), buckets)
        done = 0
        for begin, end in runs.tolist():
            suffix[begin:end] = entering[done : done + end - begin]
            done += end - begin
        begins, counts, owners = _cut_pieces(data, _runs(suffix), length)
        raw = data.tobytes()
        pieces = pa.array([raw[a:b] for a, b in zip(begins.tolist(), (begins + counts + length - 1).tolist())], pa.binary())
        pieces = pieces.dictionary_encode()
        which = pieces.indices.to_numpy()
        order = np.argsort(which, kind="stable")
        copies = np.bincount(which, minlength=len(pieces.dictionary))
        first = np.cumsum(copies) - copies
        places = begins[order].astype(np.int64).tobytes()
        bucket = (owners[order[first]] % np.uint64(BUCKETS_A_BLOCK * buckets)).astype(np.int64)
        return pa.table(
            {
                "block": np.full(len(copies), key[0].as_py(), np.int64),
                "bucket": bucket,
                "piece": pieces.dictionary,
                "copies": copies.astype(np.int64),
                "places": pa.array([places[8 * a : 8 * (a + n)] for a, n in zip(first.tolist(), copies.tolist())], pa.binary()),
            }
        )

    def sort_bucket(table: pa.Table) -> pa.Table:
        runs = repeated_in_pieces(table["piece"].to_pylist(), table["copies"].to_numpy(), length)
        found = pa.table({"name": table["name"], "runs": pa.array([r.astype(np.int64).tobytes() for r in runs], pa.binary())})
        return found.filter(pc.greater(pc.binary_length(found["runs"]), 0))

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        first = replies.filter(pc.equal(replies["bucket"], FIRST))["keys"].cast(pa.string())
        single, copies, replies = _split(table, replies)
        data, offsets = text_buffer(single["text"])
        change = np.zeros(len(data) + 1, np.int32)
        for places, runs in zip(replies["keys"].to_pylist(), replies["extra"].to_pylist()):
            spans = np.add.outer(np.frombuffer(places, np.int64), np.frombuffer(runs, np.int64))
            change[spans[:, ::2]] += 1
            change[spans[:, 1::2]] -= 1
        begins = np.cumsum(change[:-1]) > 0
        gone = covered(begins, length)
        for text in np.flatnonzero(pc.is_in(single["body"], value_set=first.combine_chunks()).to_numpy()).tolist():
            gone[offsets[text] : offsets[text + 1]] = True
        spans = np.zeros(len(data) + 1, np.int64)
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        border = offsets[:-1][np.diff(offsets) > 0]
        first[border] = gone[border]
        spans[1:] = np.cumsum(first)
        removed = np.concatenate(([0], np.cumsum(gone)))
        kept = offsets - removed[offsets]
        found = pa.table(
            {
                "id": single["id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed[offsets]),
                "n_spans": np.diff(spans[offsets]),
                "kept": pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), single.num_rows, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])]
                ).cast(pa.binary()),
            }
        )
        size = pc.binary_length(copies["text"]).cast(pa.int64())
        whole = [copies["id"], size, size, pa.array(np.ones(len(copies), np.int64)), pa.array([b""] * len(copies), pa.binary())]
        return pa.concat_tables([found, pa.table(whole, names=found.column_names)])

    texts = blocks.groupBy("block")
    copies = _copies(blocks, length)
    names = (
        texts.cogroup(copies.groupBy("block")).applyInArrow(ask_cover, MESSAGE)
        .groupBy("bucket").applyInArrow(answer_repeated(np.uint32), MESSAGE)
    )
    folder = run_folder(docs.sparkSession, "repeated-strings")
    heads = (
        texts.cogroup(names.unionAll(copies).groupBy("block")).applyInArrow(ask_heads, MESSAGE)
        .groupBy("bucket").applyInArrow(answer_heads, MESSAGE)
    )
    found = texts.cogroup(heads.unionAll(copies).groupBy("block")).applyInArrow(cut_pieces, PIECES)
    found.withColumn("name", F.unhex(F.md5("piece"))).write.parquet(folder)
    pieces = docs.sparkSession.read.schema(PIECES + ", name binary").parquet(folder)
    repeated = (
        pieces.groupBy("bucket", "name", "piece").agg(F.sum("copies").alias("copies"))
        .groupBy("bucket").applyInArrow(sort_bucket, "name binary, runs binary")
    )
    replies = pieces.join(repeated, "name").select(
        F.lit(PIECE).cast("long").alias("bucket"), "block", F.col("places").alias("keys"), F.col("runs").alias("extra")
    )
    return (
        texts.cogroup(replies.unionAll(copies).groupBy("block"))
        .applyInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id_col)
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without any 200-byte string that occurs twice, as counts and a digest of the kept bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_strings(docs, length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
