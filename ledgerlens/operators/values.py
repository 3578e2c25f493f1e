"""How often every value of every measure occurs.

Nearly every value of a continuous measure is its own, so there are almost as
many counts as cells. Each batch of statements is counted by itself, which
leaves one row of a frequent value; only then are equal values brought together
and added up. So no task holds the values of a whole input file.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.panel import is_text, to_long


def _batch_counts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``(place, value, rows)``: the distinct values of each batch; NULL is one of them."""
    width = len(measures)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                # adding 0.0 makes -0.0 equal to 0.0
                values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width) + 0.0
                found = [np.unique(column, return_counts=True) for column in values.T]
                value = np.concatenate([v for v, _ in found])
                yield pa.RecordBatch.from_pydict({
                    "place": pa.array(np.repeat(np.arange(width, dtype="int32"), [len(v) for v, _ in found])),
                    "value": pa.array(value, mask=np.isnan(value)),
                    "rows": pa.array(np.concatenate([n for _, n in found])),
                })

    numbers = F.array(*[F.col(f"`{m}`").cast("double") for m in measures])
    return df.select(numbers.alias("numbers")).mapInArrow(count, "place int, value double, rows long")


def value_counts(tables: Mapping[str, DataFrame], measures: Sequence[str]) -> DataFrame:
    """``(column_name, value, text_value, <tables>)``: one row per measure and
    distinct value, missing ones included, with the rows of each table that hold it."""
    first = next(iter(tables.values()))
    texts = [m for m in measures if is_text(first, m)]
    numbers = [m for m in measures if m not in texts]

    def added(parts: list[DataFrame], by: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts).groupBy(*by).agg(*[F.sum(t).alias(t) for t in tables])

    def of_table(rows: DataFrame, table: str) -> DataFrame:
        counts = [(F.col("rows") if t == table else F.lit(0).cast("long")).alias(t) for t in tables]
        return rows.select(*[c for c in rows.columns if c != "rows"], *counts)

    out = []
    if numbers:
        parts = [of_table(_batch_counts(df, numbers), t) for t, df in tables.items()]
        together = reduce(DataFrame.unionByName, parts).repartition("place", "value")
        name = F.get(F.array(*map(F.lit, numbers)), F.col("place"))
        out.append(added([together], ["place", "value"]).select(
            name.alias("column_name"), "value", F.lit(None).cast("string").alias("text_value"), *tables))
    if texts:
        of = ["column_name", "value", "text_value"]
        out.append(added([of_table(to_long(df, [], texts).withColumn("rows", F.lit(1).cast("long")), t) for t, df in tables.items()], of))
    return reduce(DataFrame.unionByName, out)
