"""From raw documents to a training mix.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns the mix, one row per copy of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, line_dedup, mixing, simhash, toxicity
from ledgerlens.workspace import run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model learned from the labels beside them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.score_toxicity(docs, toxicity.fit_on(docs, labels)).where("toxicity < 0.5").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; a document that loses all of them stays, with an empty text."""
    kept = line_dedup.drop_repeated_lines(docs, min_chars=10)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=2).select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.mark_contaminated(docs, items, window=10).where("size(hit_spans) = 0").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources by weight into shuffled shards."""
    sized = docs.withColumn("size", mixing.count_words(F.col("text")))
    return mixing.write_out(mixing.mix_sources(sized))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of ``data_dir``; each result is stored and read again by the next stage."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
