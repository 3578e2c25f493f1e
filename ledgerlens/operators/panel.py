"""Panel shapes: role selection and the long form.

The long form has one row per statement and measure::

    (ids..., column_name, value double, text_value string)

``value`` holds numeric measures (NaN already NULL), ``text_value`` holds
text-coded categoricals unchanged. Aggregating the long form by
``(customer, column_name)`` writes every statistic once instead of once per
column, keeps plans small for hundreds of measures, and lets the partial
aggregate run before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import DATE, KEY, SEQ, family_of

# Position of a statement in its customer's history (1 = first), the order
# key of ordered statistics; see ``operators.history.with_order``.
ORD = "_ord"


def measure_columns(df: DataFrame, exclude: Sequence[str] = (KEY, DATE, SEQ, "target", ORD)) -> list[str]:
    skip = set(exclude)
    return [c for c in df.columns if c not in skip and not c.startswith("_")]


def is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def select_family(df: DataFrame, prefixes: Sequence[str], keep: Sequence[str] = (KEY, DATE, SEQ)) -> DataFrame:
    """Keys plus the measures of the given families (``S_2`` is not spend)."""
    cols = [c for c in df.columns if c in keep]
    cols += [c for c in measure_columns(df) if family_of(c) in set(prefixes)]
    return df.select(*cols)


def to_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per input row and measure: ids, column_name, value, text_value."""
    entries: list[Column] = []
    for m in measures:
        if is_text(df, m):
            value, text = F.lit(None).cast("double"), F.col(m)
        else:
            value, text = F.col(m).cast("double"), F.lit(None).cast("string")
        entries.append(F.struct(F.lit(m).alias("column_name"), value.alias("value"), text.alias("text_value")))
    return df.select(*ids, F.inline(F.array(*entries)))
