"""Exact ranking of all documents for a set of queries by the terms they share.

A document is a sparse vector of integer term scores, and its score for a query
is the sum over the query's terms: an inner product. Each task arranges its
documents in a ball tree. The centre and radius of a ball bound every score in
it, so a query visits the most promising balls first and stops when no ball
left can hold a better document than those it has. Bounds are rounded up; the
documents of a leaf are scored exactly, in integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import lower_ascii, pieces, split_words, text_buffer, word_table
from ledgerlens.workspace import cut_lineage

#: Bytes between terms: every ASCII character that is no letter or digit.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Queries, and distinct terms of queries, searched for in one pass over the documents.
BLOCK_QUERIES, BLOCK_TERMS = 2048, 1 << 20
#: Term scores arranged in one tree, and documents of a leaf.
TREE_ENTRIES, LEAF_DOCS = 1 << 20, 64
_MERGE_GROUPS = 256


class Sparse(NamedTuple):
    """Documents as rows of a sparse matrix: ids, where each row begins, and its terms and their scores."""

    id: np.ndarray
    begin: np.ndarray
    term: np.ndarray
    score: np.ndarray

    def rows(self, chosen: np.ndarray) -> Sparse:
        length = np.diff(self.begin)[chosen]
        begin = np.concatenate(([0], np.cumsum(length)))
        at = np.arange(begin[-1]) + np.repeat(self.begin[chosen] - begin[:-1], length)
        return Sparse(self.id[chosen], begin, self.term[at], self.score[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row with a vector over all terms; rows are never empty."""
        return np.add.reduceat(self.score * dense[self.term], self.begin[:-1])


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Text number and hash of every term of the texts, and the number of texts."""
    data, offsets = text_buffer(column)
    words = split_words(lower_ascii(data), offsets, word_table(SEPARATORS))
    return words.text, words.hash, len(offsets) - 1


def _lists(owner: np.ndarray, values: np.ndarray, rows: int, kind: pa.DataType) -> pa.ListArray:
    """Values of ascending owners as one list a row."""
    begin = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=rows))))
    return pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(values, kind))


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, np.ndarray]]]:
    """``(id, distinct term hashes)`` of the queries, in blocks that fit a task; rows that share an id are one query."""
    kind = queries.schema[id_col].dataType.simpleString()

    def read(batches):
        for batch in pieces(batches, lambda b: b.column(1)):
            text, hashes, rows = _terms(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(text, hashes.view(np.int64), rows, pa.int64())], ["id", "terms"])

    slim = queries.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    terms = slim.mapInArrow(read, f"id {kind}, terms array<long>").select("id", F.explode("terms").alias("term"))
    block, size = [], 0
    for row in terms.groupBy("id").agg(F.collect_set("term").alias("terms")).toLocalIterator():
        block.append((row["id"], np.array(row["terms"], np.int64).view(np.uint64)))
        size += len(row["terms"])
        if len(block) >= BLOCK_QUERIES or size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``(id, length, terms, counts)``: all terms of a document counted, those of the sorted vocabulary one by one."""

    def read(batches):
        for batch in pieces(batches, lambda b: b.column(1)):
            text, hashes, rows = _terms(batch.column(1))
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            pair, count = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
            owner, term = np.divmod(pair, len(vocabulary))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.bincount(text, minlength=rows), pa.int64()), _lists(owner, term, rows, pa.int32()), _lists(owner, count, rows, pa.int32())],
                ["id", "length", "terms", "counts"],
            )

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(read, "id long, length long, terms array<int>, counts array<int>")


class BallTree:
    """Documents halved again and again by which of two distant ones is nearer.

    ``above[node, query]`` is at least the best score of a query in a node.
    """

    def __init__(self, docs: Sparse, terms: int, query_term: np.ndarray, query_begin: np.ndarray):
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, Sparse] = {}
        above = []
        reach = np.sqrt(np.diff(np.append(query_begin, len(query_term))))
        todo = [(docs._replace(score=docs.score.astype(np.float64)), None, 0)]
        while todo:
            own, parent, side = todo.pop()
            node = len(self.children)
            if parent is not None:
                self.children[parent] = (node, self.children[parent][1]) if side == 0 else (self.children[parent][0], node)
            centre = np.bincount(own.term, own.score, terms) / len(own.id)
            square = np.add.reduceat(own.score**2, own.begin[:-1])
            middle = centre @ centre
            apart = square - 2 * own.dot(centre) + middle
            # what rounding may have taken from a squared distance is far below this share of its parts
            radius = math.sqrt(max(apart.max(), 0) + 1e-11 * (square.max() + middle))
            above.append((np.add.reduceat(centre[query_term], query_begin) + reach * radius) * (1 + 1e-9) + 1)
            if len(own.id) <= LEAF_DOCS:
                self.children.append(None)
                self.leaves[node] = own._replace(score=own.score.astype(np.int64))
                continue
            self.children.append((0, 0))
            first = self._from(own, square, int(apart.argmax()), terms)
            second = self._from(own, square, int(first.argmax()), terms)
            order = np.argsort(first - second, kind="stable")
            half = len(order) // 2
            todo += [(own.rows(order[half:]), node, 1), (own.rows(order[:half]), node, 0)]
        self.above = np.array(above)

    @staticmethod
    def _from(docs: Sparse, square: np.ndarray, one: int, terms: int) -> np.ndarray:
        """Squared distances of all documents from one of them."""
        dense = np.zeros(terms)
        own = slice(docs.begin[one], docs.begin[one + 1])
        dense[docs.term[own]] = docs.score[own]
        return square - 2 * docs.dot(dense) + square[one]

    def search(self, query: int, wanted: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best scores above 0 and their ids, among those given and those in the tree.

        ``wanted`` flags the query's terms. Equal scores are kept by ascending id.
        """
        scores, ids = best
        ahead = [(-self.above[0, query], 0)]
        while ahead:
            bound, node = heapq.heappop(ahead)
            least = scores[-1] if len(scores) == top else 1
            if -bound < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(ahead, (-self.above[child, query], child))
                continue
            leaf = self.leaves[node]
            found = leaf.dot(wanted)
            good = found >= least
            if good.any():
                scores, ids = np.concatenate((scores, found[good])), np.concatenate((ids, leaf.id[good]))
                order = np.lexsort((ids, -scores))[:top]
                scores, ids = scores[order], ids[order]
        return scores, ids


def _search_block(docs: DataFrame, block: list[tuple[object, np.ndarray]], top: int, id_col: str, text_col: str) -> DataFrame:
    """``(query, doc, score)``: the best documents of every task for the queries of a block, by their number in it."""
    vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
    counted = cut_lineage(count_terms(docs, vocabulary, id_col, text_col))
    used, length = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, count in zip(holding["term"].to_pylist(), holding["count"].to_pylist()):
        weight[term] = math.floor(1000 * math.log((2 * used + 2) / (2 * count + 1)))
    query_term = np.concatenate([np.searchsorted(vocabulary, terms) for _, terms in block])
    query_begin = np.cumsum([0, *(len(terms) for _, terms in block[:-1])])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[BallTree]:
        parts: list[Sparse] = []
        for batch in batches:
            count = batch.column(3).flatten().to_numpy().astype(np.int64)
            size = np.diff(batch.column(2).offsets.to_numpy())
            term = batch.column(2).flatten().to_numpy()
            longer = np.repeat(50 + 50 * batch.column(1).to_numpy() * used // length, size)
            score = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * longer))
            parts.append(Sparse(batch.column(0).to_numpy(), size, term, score))
            if sum(len(p.term) for p in parts) >= TREE_ENTRIES:
                yield plant(parts)
                parts = []
        if parts:
            yield plant(parts)

    def plant(parts: list[Sparse]) -> BallTree:
        ids, size, term, score = (np.concatenate(columns) for columns in zip(*parts))
        return BallTree(Sparse(ids, np.concatenate(([0], np.cumsum(size))), term, score), len(vocabulary), query_term, query_begin)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        best = [none] * len(block)
        wanted = np.zeros(len(vocabulary), np.int64)
        ends = [*query_begin[1:], len(query_term)]
        for tree in trees(b for b in batches if b.num_rows):
            for query, (a, b) in enumerate(zip(query_begin, ends)):
                wanted[query_term[a:b]] = 1
                best[query] = tree.search(query, wanted, best[query], top)
                wanted[query_term[a:b]] = 0
        for query, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), query), pa.int64()), pa.array(ids), pa.array(scores)], ["query", "doc", "score"]
            )

    # only documents with a term of the block can score
    rated = counted.where("id is not null and size(terms) > 0").select("id", "length", "terms", "counts")
    return rated.mapInArrow(search, "query long, doc long, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, top: int = 50,
    id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents of every query: the query's id, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, lower-cased
    (A-Z). Rare terms count more, repeats of a term in a document ever less,
    and terms of long documents less. Only scores above 0 are ranked; equal
    scores by ascending id.

    Null and empty texts have no terms: such a document is in no ranking and
    such a query has none, as has every query where ``docs`` is empty. Repeated
    rows of documents are ranked one by one; rows without an id count as
    documents but are not ranked. Query rows that share an id (or have none) are
    one query with the terms of all. Other columns are not read. A task must hold one text, however long.
    """
    kind = queries.schema[query_id_col].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame([], f"{query_id_col} {kind}, rank int, doc_id long, score long")
    best_first = [F.col("score").desc(), F.col("doc").asc()]
    for block in query_blocks(queries, query_id_col, query_text_col):
        found = _search_block(docs, block, top, id_col, text_col)
        # the best of each group of tasks come first, so that no task sorts what all tasks found for a query
        found = found.withColumn("tasks", F.spark_partition_id() % _MERGE_GROUPS)
        for group in (["query", "tasks"], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).where(F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"query long, {query_id_col} {kind}")
        ranked = ranked.unionAll(found.join(F.broadcast(names), "query").select(query_id_col, "rank", F.col("doc").alias("doc_id"), "score"))
    return ranked


def benchmark_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to every benchmark item by shared terms."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items, top=50)
