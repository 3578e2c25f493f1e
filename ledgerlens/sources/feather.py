"""Arrow IPC (Feather) export, one file per partition, written by the tasks.

Each task streams its partition's Arrow batches into a temporary file named
after the task attempt and then renames it to a name fixed by the partition
index and the export id. A retried or speculative attempt rewrites the same
final name with the same rows, so files are never doubled or left partial.
The tasks return one manifest row each; the manifest is written as Parquet
beside the files and read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.ipc as ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.workspace import cut_lineage

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def export_feather(df: DataFrame, path: str) -> DataFrame:
    export_id = uuid.uuid4().hex[:12]
    files_dir = path.rstrip("/") + "/data"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        part = ctx.partitionId()
        fs, base = pafs.FileSystem.from_uri(files_dir) if "://" in files_dir else (pafs.LocalFileSystem(), files_dir)
        fs.create_dir(base, recursive=True)
        name = f"part-{part:05d}-{export_id}.arrow"
        tmp = f"{base}/.{name}.attempt-{ctx.attemptNumber()}-{uuid.uuid4().hex[:6]}"
        rows = 0
        writer = None
        with fs.open_output_stream(tmp) as sink:
            for batch in batches:
                if writer is None:
                    writer = pa.ipc.new_file(sink, batch.schema)
                writer.write_batch(batch)
                rows += batch.num_rows
            if writer is not None:
                writer.close()
        if writer is None:
            fs.delete_file(tmp)
            return
        fs.move(tmp, f"{base}/{name}")
        yield pa.RecordBatch.from_pydict(
            {"file_name": [name], "row_count": [rows]},
            schema=pa.schema([("file_name", pa.string(), False), ("row_count", pa.int64(), False)]),
        )

    manifest_path = path.rstrip("/") + "/manifest"
    df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.mode("errorifexists").parquet(manifest_path)
    return df.sparkSession.read.parquet(manifest_path)


#: Record batches that a reading task takes, where there are more of them than shuffle partitions.
BATCHES_PER_TASK = 16


def _open(path: str):
    fs, local = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    return fs.open_input_file(local)


def list_batches(files_dir: str, manifest: DataFrame) -> DataFrame:
    """``(file_name, batch)`` for every record batch, from the files' footers."""
    base = files_dir.rstrip("/")

    def read_footers(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for name in table.column(0).to_pylist():
                with _open(f"{base}/{name}") as handle:
                    count = ipc.open_file(handle).num_record_batches
                yield pa.RecordBatch.from_pydict({"file_name": [name] * count, "batch": pa.array(range(count), pa.int32())})

    return manifest.select("file_name").mapInArrow(read_footers, "file_name string, batch int")


def read_feather(spark: SparkSession, files_dir: str, manifest: DataFrame, schema: T.StructType) -> DataFrame:
    """Read Arrow IPC files with a declared schema. Their record batches are
    dealt among the tasks, so one large file is read by many. ``manifest``
    lists the files in a ``file_name`` column (as ``export_feather`` returns
    it); neither it nor the list of batches passes through the driver."""
    base = files_dir.rstrip("/")
    target = pa.schema([(f.name, _arrow_type(f.dataType), True) for f in schema.fields])

    def read(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            wanted: dict[str, list[int]] = {}
            for name, i in zip(table.column(0).to_pylist(), table.column(1).to_pylist()):
                wanted.setdefault(name, []).append(i)
            for name, batches in wanted.items():
                with _open(f"{base}/{name}") as handle:
                    reader = ipc.open_file(handle)
                    for i in batches:
                        batch = reader.get_batch(i)
                        yield pa.RecordBatch.from_arrays([batch.column(f.name).cast(f.type) for f in target], schema=target)

    batches = cut_lineage(list_batches(files_dir, manifest))
    count = batches.count()
    tasks = min(count, max(int(spark.conf.get("spark.sql.shuffle.partitions")), count // BATCHES_PER_TASK))
    return batches.repartition(max(tasks, 1), "file_name", "batch").mapInArrow(read, schema)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dtype)
