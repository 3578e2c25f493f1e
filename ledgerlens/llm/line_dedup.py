"""Dropping lines that an earlier document already holds.

Line keys live in levelled runs: sorted, bucketed tables that hold each key once
with the first document that had it. Documents come in batches by ascending id.
A batch is merge-anti-joined with the runs, bucket by bucket and without
shuffling them, and the keys left over become its own run. When a level is full
its runs are merged into one of the next level, so there are few to search.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.workspace import run_folder

_SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LAST = (1 << 63) - 1


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space and with A-Z lower-cased."""
    line = F.btrim(line, F.lit(_SPACES))
    # lower() changes other letters too, so it serves only lines without them
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(
        F.translate(line, _UPPER, _LOWER)
    )


class LineRuns:
    """Levelled runs of line keys under one folder of their own."""

    def __init__(self, spark: SparkSession, fan_in: int = 2):
        self.spark, self.fan_in = spark, fan_in
        self.folder = run_folder(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = keys.write.option("path", f"{self.folder}/{name}").bucketBy(self.buckets, "key", "check")
        writer.sortBy("key", "check").saveAsTable(name)
        return name

    def add(self, keys: DataFrame) -> None:
        """Add the ``(key, check, first)`` rows whose key no run holds yet."""
        for name in self.names():
            keys = keys.join(self.spark.table(name), ["key", "check"], "left_anti")
        self.levels[0].append(self._write(keys))
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            full = self.levels[level]
            merged = self.spark.table(full[0])
            for name in full[1:]:
                merged = merged.unionAll(self.spark.table(name))
            if len(self.levels) == level + 1:
                self.levels.append([])
            self.levels[level + 1].append(self._write(merged.repartition(self.buckets, "key", "check")))
            self.levels[level] = []
            level += 1

    def names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def all_keys(self) -> DataFrame:
        """Every key with the first document that had it."""
        return self.spark.read.schema("key long, check long, first long").parquet(*(f"{self.folder}/{name}" for name in self.names()))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, batches: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop every line whose key a document with a smaller id also holds.

    Texts are split at line feeds. Lines are compared by :func:`line_key`;
    keys below ``min_chars`` characters are never dropped, and a document keeps
    its own repeats of a line it has first. Returns all input columns with the
    remaining lines in ``text_col``, and ``n_lines`` (before) and ``n_dropped``,
    which replace input columns of these names.

    A null or empty text is one empty line and comes back empty. A null id
    counts as the largest. Rows with the same id, repeated rows included, are
    one document and do not drop each other's lines. An empty table stays empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST))
    slim = docs.select(order.alias("id"), text.alias("text"))
    cuts = slim.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = sum((F.when(F.col("id") > c, 1).otherwise(0) for c in sorted(set(cuts))), F.lit(0))
    keys = (
        slim.select("id", F.xxhash64("text").alias("body"), F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
        .select("id", "body", "pos", line_key(F.col("line")).alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select(
            batch.alias("batch"), "id", "body", "pos",
            F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check"),
        )
    )
    runs = LineRuns(spark)
    keys.write.partitionBy("batch").parquet(f"{runs.folder}/lines")
    lines = spark.read.schema("id long, body long, pos int, key long, check long, batch int").parquet(f"{runs.folder}/lines")
    for number in range(len(set(cuts)) + 1):
        mine = lines.where(F.col("batch") == number)
        runs.add(mine.groupBy("key", "check").agg(F.min("id").alias("first")))
    gone = (
        lines.join(runs.all_keys(), ["key", "check"])
        .where("first < id")
        .groupBy("id", "body")
        .agg(F.sort_array(F.collect_set("pos")).alias("gone"))
    )
    packed = docs.select(F.struct("*").alias("doc"), order.alias("id"), text.alias("text")).withColumn(
        "body", F.xxhash64("text")
    )
    lines_of = F.split("text", "\n", -1)
    # the lines between dropped ones are taken over in whole slices
    kept = F.expr(
        "flatten(transform(sequence(1, size(edges) - 1),"
        " i -> slice(lines, edges[i - 1] + 2, edges[i] - edges[i - 1] - 1)))"
    )
    return (
        packed.join(gone, ["id", "body"], "left")
        .withColumn("lines", lines_of)
        .withColumn("edges", F.concat(F.array(F.lit(-1)), F.coalesce("gone", F.array().cast("array<int>")), F.array(F.size("lines"))))
        .select(
            "doc",
            F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("edges") - 2).cast("long").alias("n_dropped"),
        )
        .select("doc.*", F.struct("text", "n_lines", "n_dropped").alias("__found"))
        .withColumns({text_col: F.col("__found.text"), "n_lines": F.col("__found.n_lines"), "n_dropped": F.col("__found.n_dropped")})
        .drop("__found")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines of earlier documents, as counts and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_lines(docs.select("doc_id", "text"), min_chars=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
