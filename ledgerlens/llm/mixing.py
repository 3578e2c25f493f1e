"""Mixing sources to target weights.

Documents are dealt by hash into blocks of about equal word counts, so a
source's block numbers are a random order of its documents. A target is met by
whole passes over the source and the first blocks of one more; the document at
the end is cut. The blocks drawn from all sources are then divided among output
shards by a splitting tree: at each node a multivariate hypergeometric draw says
how many blocks of each source go left, so quotas are used up exactly and every
shard is a fair sample of the mix. Any shard can be worked out alone, from the
seed and the quotas.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS_PER_SHARD = 64


class Quota(NamedTuple):
    """Blocks of a source, whole passes over them, and the blocks begun in one more pass."""

    blocks: int
    passes: int
    begun: int


def count_words(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: np.ndarray, weights: np.ndarray, most: float = 3.0) -> np.ndarray:
    """Split the sum of all sizes by weight; no target above ``most`` times its size, the excess goes to the others."""
    targets, capped = np.zeros(len(sizes)), sizes <= 0
    while not capped.all():
        left = sizes.sum() - most * sizes[capped].sum()
        targets = np.where(capped, most * sizes, left * weights / weights[~capped].sum())
        above = ~capped & (targets > most * sizes)
        if not above.any():
            break
        capped |= above
    return targets


def shard_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks that one shard gets of each source.

    Walks down the tree from all shards to this one. Nodes draw from
    generators of their own, so every task finds the same tree.
    """
    low, high, first, left = 0, shards, np.zeros_like(quotas), quotas.copy()
    while high - low > 1:
        middle = (low + high) // 2
        draws = int(left.sum()) * (middle - low) // (high - low)
        generator = np.random.default_rng([seed, low, high])
        taken = generator.multivariate_hypergeometric(left, draws, method="marginals")
        if shard < middle:
            high, left = middle, taken
        else:
            low, first, left = middle, first + taken, left - taken
    return first, left


def _draws(spark: SparkSession, quotas: list[Quota], shards: int, seed: int) -> DataFrame:
    """``(source_number, block, draws)``: the pass and shard of every draw of a block."""
    total = np.array([q.blocks * q.passes + q.begun for q in quotas], np.int64)

    def walk(batches):
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                for number, (first, count) in enumerate(zip(*shard_quotas(total, shards, shard, seed))):
                    blocks, passes, begun = quotas[number]
                    for turn in range(first // blocks, (first + count - 1) // blocks + 1) if count else ():
                        order = np.random.default_rng([seed, number, turn]).permutation(blocks if turn < passes else begun)
                        own = order[max(first - turn * blocks, 0) : first + count - turn * blocks]
                        yield pa.RecordBatch.from_pydict(
                            {
                                "source_number": np.full(len(own), number), "block": own,
                                "turn": np.full(len(own), turn), "shard": np.full(len(own), shard),
                            }
                        )

    rows = spark.range(shards).mapInArrow(walk, "source_number long, block long, turn long, shard long")
    return rows.groupBy("source_number", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "shard"))).alias("draws"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0, shard_words: int = 50_000_000,
    seed: int = 17, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
) -> DataFrame:
    """Plan a mix of as many words as all documents have, shared among the sources by weight.

    Sources in code point order, null last, take ``weights`` in turn, from the
    first again after the last. No target exceeds ``most`` times the size of its
    source. Returns all input rows and columns with ``source_size``, ``target``
    (of the source) and ``copies``, an array of ``(turn, shard, words)``, one per
    copy in the mix; these replace columns of the same names. ``words`` is the
    size of the document, but for one that a source's target cuts short.

    The table of sources (one row each) is worked out on the driver. Null sizes
    count as 0, and documents without words get no copies. Rows with equal ids
    are drawn together, so a repeated row at the cut may exceed the target by its
    own size. An empty table stays empty. Reruns agree.
    """
    spark = docs.sparkSession
    own = {"source": F.col(source_col).cast("string"), "size": F.coalesce(F.col(size_col).cast("long"), F.lit(0))}
    # the generated order must not depend on the session's settings
    own["place"] = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    slim = cut_lineage(docs.select(*(c.alias(n) for n, c in own.items())))
    rows = slim.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = np.array([r["size"] for r in rows], float)
    targets = share_targets(sizes, np.array([weights[i % len(weights)] for i in range(len(rows))], float), most)
    shards = max(1, math.ceil(sizes.sum() / shard_words))
    block_words = max(1.0, sizes.sum() / (shards * BLOCKS_PER_SHARD))
    blocks = [max(1, round(s / block_words)) for s in sizes]
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    sources = spark.createDataFrame(
        [
            (i, r.source, int(s), float(t), b, p, round(t - p * s))
            for i, (r, s, t, b, p) in enumerate(zip(rows, sizes, targets, blocks, passes))
        ],
        "source_number long, source string, source_size long, target double, blocks long, passes long, rest long",
    )
    block = F.pmod("place", "blocks").alias("block")
    placed = slim.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source"))).select("*", block)

    # the block in which the last pass over a source ends, and the document in that block
    so_far = Window.partitionBy("source_number").orderBy("block")
    ends = (
        placed.groupBy("source_number", "rest", "block").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where("before < rest and rest <= before + words")
        .select("source_number", F.col("block").alias("end_block"), (F.col("rest") - F.col("before")).alias("rest"))
    )
    so_far = Window.partitionBy("source_number").orderBy("place")
    cuts = (
        placed.drop("rest").join(ends, "source_number").where("block = end_block")
        .groupBy("source_number", "end_block", "rest", "place").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where("before < rest and rest <= before + words")
        .select("source_number", "end_block", F.col("place").alias("end_place"), (F.col("rest") - F.col("before")).alias("end_words"))
        .collect()  # one row per source at most
    )
    ended = {r.source_number: r for r in cuts}
    quotas = [Quota(b, p, ended[i].end_block + 1 if i in ended else 0) for i, (b, p) in enumerate(zip(blocks, passes))]
    ends = spark.createDataFrame(cuts, "source_number long, end_block long, end_place long, end_words long")
    sources = sources.join(ends, "source_number", "left")

    packed = docs.select(F.struct("*").alias("doc"), *(c.alias(n) for n, c in own.items()))
    planned = (
        packed.withColumnRenamed("source", "of")
        .join(sources, F.col("of").eqNullSafe(F.col("source")), "left")
        .withColumn("block", block)
        .join(_draws(spark, quotas, shards, seed), ["source_number", "block"], "left")
    )
    last = F.expr(
        "case when block < end_block or block = end_block and place < end_place then size"
        " when block = end_block and place = end_place then least(size, end_words) else 0 end"
    )
    copies = F.filter(
        F.transform(
            F.coalesce("draws", F.array().cast("array<struct<turn:bigint,shard:bigint>>")),
            lambda d: F.struct(d["turn"], d["shard"], F.when(d["turn"] < F.col("passes"), F.col("size")).otherwise(last).alias("words")),
        ),
        lambda c: c["words"] > 0,
    )
    return (
        planned.select("doc", F.struct("source_size", "target", copies.alias("copies")).alias("__mix"))
        .select("doc.*", "__mix")
        .withColumns({c: F.col(f"__mix.{c}") for c in ("source_size", "target", "copies")})
        .drop("__mix")
    )


def write_out(planned: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself: one row per copy, with ``turn``, ``shard``, ``words`` and ``place``, its shuffled order in the shard.

    A copy that its source's target cuts short keeps its first words, joined by one space.
    """
    rows = planned.select("*", F.explode("copies").alias("__copy")).drop("copies")
    whole = F.col("__copy.words") >= count_words(F.col(text_col))
    first_words = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)), F.lit(1), F.col("__copy.words").cast("int")), " ")
    return rows.withColumns(
        {
            text_col: F.when(whole, F.col(text_col)).otherwise(first_words),
            **{c: F.col(f"__copy.{c}") for c in ("turn", "shard", "words")},
            "place": F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), F.col("__copy.turn"), F.col("__copy.shard")),
        }
    ).drop("__copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 1, 2, 3 takes from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = cut_lineage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    taken = F.expr("aggregate(copies, 0L, (n, c) -> n + c.words)")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")
