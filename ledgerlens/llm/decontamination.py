"""Finding passages of benchmark items in training documents.

Every window of an item is a set of word shingles. A document that contains the
window contains all of them, so it is enough to look for one, and the rarest in
the corpus leaves the fewest candidates. A candidate must leave room for the
window before and after the shingle, and is then compared word by word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlens.llm.blocks import member
from ledgerlens.llm.words import Words, lower_ascii, pieces, split_words, text_buffer, windows

#: Item words searched for at once, up to 60 bytes each on every executor. A larger benchmark is searched in several parts.
PART_WORDS = 2_000_000
#: Candidates compared, and item names written, at once.
AT_ONCE = 1_000_000
_PIECE_WORDS = 100_000
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SPAN = StructType([StructField("begin", LongType()), StructField("end", LongType())])


class Item(NamedTuple):
    """Consecutive words of one benchmark item and the length of its windows."""

    name: str | None
    window: int
    hashes: np.ndarray


class Shingles(NamedTuple):
    """One shingle per window, ordered by hash: the number of the window, and the shingle's place in it."""

    hash: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def _words(column: pa.Array) -> Words:
    data, offsets = text_buffer(column)
    return split_words(lower_ascii(data), offsets, _WORD_BYTES)


def _item_pieces(items: DataFrame, window: int, name_col: str, text_col: str) -> DataFrame:
    """Word hashes of each item; long items in pieces that overlap by a window less one word."""

    def cut(batches):
        for batch in pieces(batches, lambda b: b.column(1)):
            words = _words(batch.column(1))
            rows = []
            for text, name in enumerate(batch.column(0).to_pylist()):
                a, b = np.searchsorted(words.text, [text, text + 1])
                size = min(window, b - a)
                for start in range(a, max(b - size + 1, a) if size else a, _PIECE_WORDS):
                    rows.append((name, size, words.hash[start : min(start + _PIECE_WORDS + size - 1, b)].tobytes()))
            names, sizes, hashes = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary())],
                ["name", "window", "hashes"],
            )

    slim = items.select(F.col(name_col).cast("string").alias("name"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(cut, "name string, window long, hashes binary").distinct()


def _runs_of(amounts: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Consecutive ranges whose amounts add up to ``most`` at most; one entry above that is a range of its own."""
    total, begin, out = np.concatenate(([0], np.cumsum(amounts))), 0, []
    while begin < len(amounts):
        end = max(int(np.searchsorted(total, total[begin] + most, "right")) - 1, begin + 1)
        out.append((begin, end))
        begin = end
    return out


def _expand(begin: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The numbers ``begin``, ``begin + 1``, ... of each range, ``times`` many."""
    return np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())


class ItemIndex:
    """The distinct windows of a bounded part of the benchmark, and the items that hold each of them.

    Items often share whole sentences, such as the opening of a question. A
    window is searched for once, however many items hold it.
    """

    def __init__(self, items: list[Item], shingle: int):
        self.shingle = shingle
        self.names = list({i.name for i in items if i.name is not None})
        number = {name: n for n, name in enumerate(self.names)}
        self.words = np.concatenate([np.empty(0, np.uint64), *(i.hashes for i in items)])
        lengths = np.array([len(i.hashes) for i in items], np.int64)
        sizes = np.repeat(np.array([i.window for i in items], np.int64), lengths)
        starts = np.flatnonzero(np.repeat(np.cumsum(lengths), lengths) - np.arange(len(self.words)) >= sizes)
        item = np.repeat(np.array([number.get(i.name, -1) for i in items], np.int64), lengths)[starts]
        first = self._first_equal(starts, sizes[starts])
        self.start, window = np.unique(first, return_inverse=True)
        self.size = sizes[self.start]
        held = np.unique(np.stack([window, item])[:, item >= 0], axis=1)
        self.items = held[1].astype(np.int32)
        self.items_at = np.searchsorted(held[0], np.arange(len(self.start) + 1))
        self.shingles: dict[int, Shingles] = {}

    def _first_equal(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The first of all windows with the same words, for each window."""
        first = starts.copy()
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            _, one, of = np.unique(windows(self.words, size)[starts[own]], return_index=True, return_inverse=True)
            candidate, same = starts[own][one][of], np.ones(len(own), bool)
            for place in range(size):
                same &= self.words[candidate + place] == self.words[starts[own] + place]
            first[own[same]] = candidate[same]
        return first

    def _by_size(self):
        """Windows of one size, the length of their shingles, and how many each has."""
        for size in np.unique(self.size).tolist():
            length = min(size, self.shingle)
            yield np.flatnonzero(self.size == size), length, size - length + 1

    def all_shingles(self) -> dict[int, np.ndarray]:
        """Sorted hashes of the shingles of all windows, by length."""
        found: dict[int, np.ndarray] = {}
        for own, length, room in self._by_size():
            inside = np.zeros(len(self.words) - length + 1, bool)
            for offset in range(room):
                inside[self.start[own] + offset] = True
            found[length] = np.union1d(found.get(length, np.empty(0, np.uint64)), windows(self.words, length)[inside])
        return found

    def choose_rarest(self, counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Choose of each window the shingle that the corpus has least often; drop windows with an absent one."""
        chosen: dict[int, list[Shingles]] = {}
        for own, length, room in self._by_size():
            hashes = windows(self.words, length)
            known, total = counts[length]
            least = np.full(len(own), np.iinfo(np.int64).max)
            offset = np.zeros(len(own), np.int8)
            for place in range(room):
                wanted = hashes[self.start[own] + place]
                times = np.zeros(len(own), np.int64)
                there = member(wanted, known)
                times[there] = total[np.searchsorted(known, wanted[there])]
                fewer = times < least
                least[fewer], offset[fewer] = times[fewer], place
            own, offset = own[least > 0], offset[least > 0]
            chosen.setdefault(length, []).append(Shingles(hashes[self.start[own] + offset], own, offset))
        for length, parts in chosen.items():
            joined = [np.concatenate(column) for column in zip(*parts)]
            order = np.argsort(joined[0], kind="stable")
            self.shingles[length] = Shingles(*(column[order] for column in joined))

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences of windows in the texts, and the windows' numbers."""
        found, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for length, chosen in self.shingles.items():
            hashes = windows(words.hash, length)
            at = np.flatnonzero(member(hashes, chosen.hash))
            low = np.searchsorted(chosen.hash, hashes[at], "left")
            times = np.searchsorted(chosen.hash, hashes[at], "right") - low
            for a, b in _runs_of(times, AT_ONCE):
                entry = _expand(low[a:b], times[a:b])
                start = np.repeat(at[a:b], times[a:b]) - chosen.offset[entry]
                number = chosen.window[entry]
                size = self.size[number]
                fits = (start >= 0) & (start + size <= len(words.hash))
                start, number, size = start[fits], number[fits], size[fits]
                same = words.text[start] == words.text[start + size - 1]
                start, number, size = start[same], number[same], size[same]
                for place in range(int(size.max(initial=0))):
                    inside = np.minimum(place, size - 1)
                    same = words.hash[start + inside] == self.words[self.start[number] + inside]
                    start, number, size = start[same], number[same], size[same]
                found.append(start)
                numbers.append(number)
        return np.concatenate(found), np.concatenate(numbers)

    def items_of(self, text: np.ndarray, number: np.ndarray, texts: int):
        """``(first text, last text, item names of each)`` for consecutive texts with the given windows."""
        pairs = np.unique(text * len(self.start) + number) if len(text) else np.empty(0, np.int64)
        text, number = np.divmod(pairs, max(len(self.start), 1))
        times = self.items_at[number + 1] - self.items_at[number]
        border = np.searchsorted(text, np.arange(texts + 1))
        amount = np.diff(np.concatenate(([0], np.cumsum(times)))[border])
        names = pa.array(self.names, pa.string())
        for a, b in _runs_of(amount, AT_ONCE):
            own = slice(border[a], border[b])
            item = self.items[_expand(self.items_at[number[own]], times[own])]
            held = np.unique(np.repeat(text[own], times[own]) * max(len(names), 1) + item)
            of, item = np.divmod(held, max(len(names), 1))
            offsets = np.searchsorted(of, np.arange(a, b + 1)).astype(np.int32)
            yield a, b, pa.ListArray.from_arrays(offsets, names.take(pa.array(item)))


def _shingle_counts(docs: DataFrame, shingles: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """How often the whole corpus has each of these shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(shingles)

    def count(batches):
        wanted = shared.value
        totals = {n: np.zeros(len(w), np.int64) for n, w in wanted.items()}
        for batch in pieces(batches, lambda b: b.column(0)):
            words = _words(batch.column(0))
            for length, hashes in wanted.items():
                seen = windows(words.hash, length)
                seen = seen[member(seen, hashes)]
                totals[length] += np.bincount(np.searchsorted(hashes, seen), minlength=len(hashes))
        for length, total in totals.items():
            some = np.flatnonzero(total)
            columns = [np.full(len(some), length), wanted[length][some].view(np.int64), total[some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "hash", "total"])

    rows = docs.mapInArrow(count, "length long, hash long, total long").groupBy("length", "hash").agg(F.sum("total").alias("total"))
    table = rows.toArrow()  # one row per shingle of the index at most
    length, hashes, total = (table[c].to_numpy() for c in ("length", "hash", "total"))
    out = {}
    for n in shingles:
        own = hashes[length == n].view(np.uint64)
        order = np.argsort(own)
        out[n] = own[order], total[length == n][order]
    return out


def mark_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5,
    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Mark the words of each document inside any occurrence of a benchmark window.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    A window is ``window`` consecutive words of an item; a shorter item is one
    window. Returns all input columns and ``n_words``, ``hit_spans`` (maximal
    runs of hit words, end exclusive) and ``hit_items`` (sorted ids, as text, of
    the items with occurring windows), which replace columns of these names.

    Null texts have no words, and items without words no windows. Repeated
    items count once. An item with a null id is found but not named. Without
    items no document is hit.
    """
    spark = docs.sparkSession
    benchmark = _item_pieces(items, window, item_id_col, item_text_col).cache()
    words = benchmark.agg(F.sum(F.octet_length("hashes") / 8)).first()[0] or 0
    parts = int(words // PART_WORDS) + 1
    schema = StructType(
        [
            StructField("doc", docs.select(F.struct("*").alias("doc")).schema["doc"].dataType),
            StructField("n_words", LongType()),
            StructField("hit_spans", ArrayType(SPAN)),
            StructField("hit_items", ArrayType(StringType())),
        ]
    )
    marked = docs.select(
        F.struct("*").alias("doc"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(ArrayType(SPAN)).alias("hit_spans"), F.array().cast("array<string>").alias("hit_items"),
    )
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("name", "hashes"), F.lit(parts)) == part).collect()
        index = ItemIndex([Item(r.name, r.window, np.frombuffer(r.hashes, np.uint64)) for r in rows], shingle)
        texts = docs.select(F.col(text_col).cast("string").alias("text"))
        index.choose_rarest(_shingle_counts(texts, index.all_shingles()))
        marked = marked.mapInArrow(_marker(spark.sparkContext.broadcast(index), text_col), schema)
    benchmark.unpersist()
    items_found = F.sort_array(F.array_distinct("hit_items")).alias("hit_items")
    return marked.select("doc.*", F.struct("n_words", "hit_spans", items_found).alias("__found")).withColumns(
        {c: F.col(f"__found.{c}") for c in ("n_words", "hit_spans", "hit_items")}
    ).drop("__found")


def _marker(index, text_col: str):
    """Function that adds the matches of one index to the rows of its batches."""

    def mark(batches):
        text_of = lambda b: b.column(0).field(text_col).cast(pa.string())
        for batch in pieces(batches, text_of):
            words = _words(text_of(batch))
            first_word = np.searchsorted(words.text, np.arange(batch.num_rows + 1))
            start, number = index.value.matches(words)
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, start, 1)
            np.subtract.at(change, start + index.value.size[number], 1)
            hit = np.cumsum(change[:-1]) > 0
            spans = [[] for _ in range(batch.num_rows)]
            for text, earlier in enumerate(batch.column(2).to_pylist()):
                for span in earlier:
                    hit[first_word[text] + span["begin"] : first_word[text] + span["end"]] = True
            for text in np.unique(words.text[hit]).tolist():
                a, b = first_word[text : text + 2]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].view(np.int8), [0])))).tolist()
                spans[text] = [{"begin": x, "end": y} for x, y in zip(edges[::2], edges[1::2])]
            spans = pa.array(spans, batch.schema.field(2).type)
            for a, b, items in index.value.items_of(words.text[start], number, batch.num_rows):
                before = batch.column(3).slice(a, b - a)
                if len(before.flatten()):  # found by earlier parts of the benchmark
                    items = pa.array([x + y for x, y in zip(before.to_pylist(), items.to_pylist())], items.type)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(first_word)[a:b]), spans.slice(a, b - a), items],
                    ["doc", "n_words", "hit_spans", "hit_items"],
                )

    return mark


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item, and the items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    hit = F.expr("aggregate(hit_spans, 0L, (n, s) -> n + s.end - s.begin)")
    return mark_contaminated(docs, items, window=10).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
