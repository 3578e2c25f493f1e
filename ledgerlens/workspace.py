"""Where jobs write their tables and checkpoints.

Jobs write to a shared folder: ``spark.ledgerlens.outputRoot`` if the session
sets it, else a folder under ``spark.checkpoint.dir``. Every job run takes a
fresh sub-folder, so a run never replaces or removes files of another run.
Only a local-mode session without either setting gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.ledgerlens.outputRoot"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/ledgerlens-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark).rstrip('/')}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder.

    Used where later stages must see exactly the same rows and partitions
    as earlier ones (sampled range bounds could move on recomputation).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as a table of its own and read back."""
    path = run_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
