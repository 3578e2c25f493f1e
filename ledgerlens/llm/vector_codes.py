"""Short codes for embedding vectors: each part of a vector becomes the number of its nearest codebook entry.

Components become integers, so every sum and distance is exact and reruns
agree. Equal parts are counted once over the whole table and sorted, so a task
holds a run of a lexicographic trie. It walks its run depth first: parts that
begin alike share the distances summed over what they share, and a leaf picks
its nearest entry and adds its weighted components to that entry's sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.workspace import cut_lineage

#: Integer steps of a component of 1.0.
SCALE = 1024
#: Leaves of the trie visited at a time, each with a distance to every entry.
_LEAVES = 1024


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equally near ones) of each part, and the squared distance.

    ``parts`` are integer rows in lexicographic order; any order is right,
    but only neighbours share their beginnings.
    """
    width = entries.shape[1]
    reach = int(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.int32 if (2 * reach) ** 2 * width < 2**31 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    code, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    path = np.zeros((width, len(entries)), kind)  # distances along the way to the last leaf
    for a in range(0, len(parts), _LEAVES):
        leaves = parts[a : a + _LEAVES]
        branches = np.ones(leaves.shape, bool)
        branches[1:] = leaves[1:] != leaves[:-1]
        if a:
            branches[0] = leaves[0] != parts[a - 1]
        branches = np.logical_or.accumulate(branches, axis=1)
        above, node = np.zeros((1, len(entries)), kind), np.zeros(len(leaves), np.int64)
        for depth in range(width):
            new = np.flatnonzero(branches[:, depth])
            steps = leaves[new, depth, None] - entries[None, :, depth]
            steps *= steps
            steps += above[node[new]]
            node = np.cumsum(branches[:, depth])
            if len(new) and new[0] == 0:
                node -= 1
            else:  # the first leaf still hangs on the path to the last one
                steps = np.concatenate((path[None, depth], steps))
            path[depth] = steps[-1]
            above = steps
        best = above.argmin(axis=1)
        code[a : a + _LEAVES] = best[node]
        distance[a : a + _LEAVES] = above[np.arange(len(best)), best][node]
    return code, distance


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str | None) -> DataFrame:
    """``(id, label, vector)`` with integer components, without vectors that are null, empty or hold null, NaN or infinity."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.where(finite & (F.size(vector) > 0)).select(
        F.col(id_col).alias("id"),
        (F.col(label_col) if label_col else F.lit(None).cast("int")).alias("label"),
        F.transform(vector, lambda x: F.floor(x * SCALE)).alias("vector"),
    )


def _check(vectors: DataFrame, parts: int) -> int:
    """The length of all vectors, 0 without any; fails where parts cannot be cut or distances would overflow."""
    least, most, reach = vectors.agg(
        F.min(F.size("vector")), F.max(F.size("vector")),
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))),
    ).first()
    if least is None:
        return 0
    if least != most or least % parts:
        raise ValueError(f"vectors have {least} to {most} components; they need one length that {parts} divides")
    if (2 * reach) ** 2 * most >= 2**63:
        raise ValueError(f"components up to {reach / SCALE:g} are too large for exact 64-bit distances")
    return most


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One codebook per part position, entries by components, from ``(id, vector)`` rows of ``integer_vectors``.

    Entries begin as the parts of the vectors with the smallest ids (fewer
    vectors make fewer entries). Each round moves every entry to the floored
    mean of its parts; an entry without parts stays. Only codebooks and their
    sums, whose size does not depend on the number of vectors, reach the driver.
    """
    length = _check(vectors, parts)
    if not length:
        return []
    width = length // parts
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"]
    books = np.split(_matrix(first), parts, axis=1)

    cuts = F.array(*(F.slice("vector", p * width + 1, width) for p in range(parts)))
    counted = vectors.select(F.posexplode(cuts).alias("position", "part")).groupBy("position", "part").count()
    trie = cut_lineage(counted.repartitionByRange("position", "part").sortWithinPartitions("position", "part"))

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books=tuple(books)) -> Iterator[pa.RecordBatch]:
            totals = {p: np.zeros((len(book), width + 1), np.int64) for p, book in enumerate(books)}
            for batch in batches:
                position, rows = batch.column(0).to_numpy(), _matrix(batch.column(1))
                weight = batch.column(2).to_numpy()
                for p in np.unique(position):
                    own = position == p
                    code, _ = nearest_entries(rows[own], books[p])
                    weighted = np.column_stack((weight[own], rows[own] * weight[own, None]))
                    np.add.at(totals[p], code, weighted)
            for p, total in totals.items():
                used = np.flatnonzero(total[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), p)), pa.array(used), pa.array(list(total[used]), pa.list_(pa.int64()))],
                    ["position", "entry", "sums"],
                )

        found = trie.mapInArrow(sums, "position long, entry long, sums array<long>")
        total = F.array(*(F.sum(F.col("sums")[i]) for i in range(width + 1)))
        moved = found.groupBy("position", "entry").agg(total.alias("sums")).toArrow()
        position, entry, summed = moved["position"].to_numpy(), moved["entry"].to_numpy(), _matrix(moved["sums"])
        books = [book.copy() for book in books]
        for p, book in enumerate(books):
            own = position == p
            book[entry[own]] = summed[own, 1:] // summed[own, :1]
    return books


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``(id, label, codes, error)``: the nearest entry of each part and the squared distances summed over parts."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = [], np.zeros(batch.num_rows, np.int64)
            for rows, book in zip(np.split(_matrix(batch.column(2)), len(books), axis=1), books):
                distinct, at = np.unique(rows, axis=0, return_inverse=True)
                code, distance = nearest_entries(distinct, book)
                codes.append(code[at])
                error += distance[at]
            listed = pa.FixedSizeListArray.from_arrays(pa.array(np.column_stack(codes).ravel()), len(books))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), listed.cast(pa.list_(pa.int64())), pa.array(error)],
                ["id", "label", "codes", "error"],
            )

    kinds = vectors.schema
    schema = kinds["id"].dataType, kinds["label"].dataType
    return vectors.select("id", "label", "vector").mapInArrow(
        assign, f"id {schema[0].simpleString()}, label {schema[1].simpleString()}, codes array<long>, error long"
    )


def compress_vectors(
    df: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = "label",
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks that turn codes back into vectors.

    The first has ``id``, ``label``, ``codes`` (an entry number per part) and
    ``error`` (squared distance in steps of 1/1024). Other columns of ``df``
    are not read. Vectors that are null, empty or hold null, NaN or infinite
    components are left out. Repeated rows count each time and get equal codes;
    rows without an id are coded too, and seed a codebook only after all
    others. An empty table gives no codes and no codebooks. Vectors of
    different lengths, or of components too large for exact distances, are
    refused with a ValueError.
    """
    vectors = integer_vectors(df, id_col, vector_col, label_col)
    books = fit_codebooks(vectors, parts, entries, rounds)
    if not books:
        return vectors.select("id", "label", F.array().cast("array<long>").alias("codes"), F.lit(0).cast("long").alias("error")), []
    return encode(vectors, books), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, its error and the error summed over its label."""
    coded, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    coded = cut_lineage(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of_label"])).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
