"""Inputs shared by the jobs: the clean statement panels, labels and scores
read from a data folder holding ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.statements import load_panel, read_labels, read_scores, read_statements


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_statements(spark, table_path(data_dir, "train_statements"))


def raw_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_statements(spark, table_path(data_dir, "test_statements"))


def train_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_panel(spark, table_path(data_dir, "train_statements"))


def test_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_panel(spark, table_path(data_dir, "test_statements"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, table_path(data_dir, "train_labels"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, table_path(data_dir, "model_scores"))
