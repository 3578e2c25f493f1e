"""Jobs over the test tables and over small tables built here: ingest laws,
the list recipe, Arrow export, the feature store, tree attribution and the
streaming jobs' restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.ipc as ipc
from pyspark.sql import functions as F

from ledgerlens.plans.common import raw_train
from ledgerlens.plans.summaries import latest_statement
from ledgerlens.schema import  SEQ
from ledgerlens.sources.feather import export_feather, read_feather
from ledgerlens.sources.statements import clean_statements, quarantine_rows


def test_ingest_law_on_odd_rows(spark, odd):
    raw = raw_train(spark, odd)
    panel = clean_statements(raw)
    quarantined = quarantine_rows(raw).count()
    valid = raw.join(quarantine_rows(raw).select(SEQ), SEQ, "left_anti")
    repeats = valid.count() - valid.select(SEQ).distinct().count()
    assert raw.count() == panel.count() + quarantined + repeats
    assert panel.select(SEQ).distinct().count() == panel.count()
    floats = [f.name for f in panel.schema.fields if f.dataType.simpleString() == "float"]
    assert panel.where(F.greatest(*[F.isnan(c).cast("int") for c in floats]) == 1).count() == 0


def test_feather_export_round_trip(spark):
    root = tempfile.mkdtemp(prefix="feather-test-")
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") * 0.5).alias("half")).repartition(4)
    manifest = export_feather(df, root + "/export").collect()
    assert len({r["file_name"] for r in manifest}) == len(manifest)
    assert sum(r["row_count"] for r in manifest) == 1000
    ids = []
    for r in manifest:
        reader = ipc.open_file(f"{root}/export/data/{r['file_name']}")
        ids += reader.read_all().column("id").to_pylist()
    assert sorted(ids) == list(range(1000))
    back = read_feather(spark, root + "/export/data", spark.read.parquet(root + "/export/manifest"), df.schema)
    assert sorted((r["id"], r["half"]) for r in back.collect()) == [(i, i * 0.5) for i in range(1000)]
    assert not glob.glob(f"{root}/export/data/.*")


def test_one_large_arrow_file_is_read_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="feather-test-")
    df = spark.range(0, 60_000).coalesce(1)
    manifest = export_feather(df, root + "/export")
    assert manifest.count() == 1
    back = read_feather(spark, root + "/export/data", manifest, df.schema)
    tasks = back.groupBy(F.spark_partition_id()).agg(F.sum("id").alias("total")).collect()
    assert len(tasks) > 2 and sum(r["total"] for r in tasks) == 60_000 * 59_999 // 2


def test_latest_statement_keeps_one_row_a_task_before_the_shuffle(spark, sf0001, capsys):
    latest_statement(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert plan.index("WindowGroupLimit [customer_ID") < plan.index("Exchange hashpartitioning(customer_ID") < plan.rindex("WindowGroupLimit [customer_ID")


def _stored_files(root):
    return set(glob.glob(f"{root}/**/*.parquet", recursive=True))


def test_stream_ingest_survives_restart_without_doubles(spark, sf0001):
    from ledgerlens.streaming.statements import ingest_stream

    root = tempfile.mkdtemp(prefix="stream-test-")
    raw = raw_train(spark, sf0001)
    arrive = root + "/arrive"
    os.makedirs(arrive)
    # Two deliveries; the second repeats some statements of the first.
    raw.where(F.col(SEQ) % 2 == 0).coalesce(1).write.parquet(root + "/one")
    raw.where(F.col(SEQ) % 3 != 0).coalesce(1).write.parquet(root + "/two")
    for phase in ("one", "two"):
        for i, f in enumerate(sorted(glob.glob(f"{root}/{phase}/part-*.parquet"))):
            os.link(f, f"{arrive}/{phase}-{i}.parquet")
        ingest_stream(spark, arrive, root + "/panel", root + "/quarantine", root + "/checkpoints")
    panel = spark.read.parquet(root + "/panel")
    expected = clean_statements(raw.where((F.col(SEQ) % 2 == 0) | (F.col(SEQ) % 3 != 0)))
    assert panel.count() == panel.select(SEQ).distinct().count()
    assert sorted(r[0] for r in panel.select(SEQ).collect()) == sorted(r[0] for r in expected.select(SEQ).collect())


def test_feature_correlation_against_pandas(spark, sf001):
    from ledgerlens.plans.profiling import CORRELATION_STATS, feature_correlation
    from ledgerlens.plans.summaries import numeric_summary_table

    got = feature_correlation(spark, sf001).toPandas()
    wide = numeric_summary_table(clean_statements(raw_train(spark, sf001)), CORRELATION_STATS).toPandas()
    assert len(got) == len(CORRELATION_STATS) * 163 * 162 // 2
    sample = got.sample(n=300, random_state=0)
    for r in sample.itertuples():
        pair = wide[[r.col_a, r.col_b]].dropna().astype("float64")
        a, b = pair[r.col_a], pair[r.col_b]
        if len(pair) < 2 or a.nunique() < 2 or b.nunique() < 2:
            assert pd.isna(r.corr), (r.col_a, r.col_b, r.corr)
        else:
            assert abs(r.corr - np.corrcoef(a, b)[0, 1]) < 1e-6, (r.col_a, r.col_b)
