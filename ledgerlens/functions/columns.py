"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

def parse_iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` text as a date; NULL for anything else, including
    impossible calendar dates such as 2017-02-30."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def last_non_null(x: Column, ordering: Column) -> Column:
    return F.max_by(x, F.when(x.isNotNull(), ordering))


def first_non_null(x: Column, ordering: Column) -> Column:
    return F.min_by(x, F.when(x.isNotNull(), ordering))


def divide(num: Column, den: Column, on_zero: str = "infinity") -> Column:
    """``num / den`` without ANSI errors: a zero divisor gives signed infinity
    by the dividend's sign, and NULL for 0 / 0 (``on_zero="null"`` gives NULL)."""
    num = num.cast("double")
    den = den.cast("double")
    if on_zero == "null":
        return F.try_divide(num, den)
    inf = F.lit(float("inf"))
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when((den == 0) & (num > 0), inf)
        .when((den == 0) & (num < 0), -inf)
        .when(den == 0, F.lit(None).cast("double"))
        .otherwise(num / den)
    )


def sample_skew(x: Column) -> Column:
    """Bias-corrected sample skewness: NULL below three values, 0 when all
    values are equal."""
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(x) == F.max(x), F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def hex_to_long(key: Column) -> Column:
    """Last 16 hex digits of a key as a signed two's-complement 64-bit integer."""
    tail = F.lower(F.substring(key, -16, 16))
    return F.conv(tail, 16, -10).cast("long")


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def month_label(date: Column) -> Column:
    """Year and month without padding, like ``2017_3``."""
    return F.concat_ws("_", F.year(date), F.month(date))


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; NULL when fewer
    than two such rows or either side is constant on them."""
    both = a.isNotNull() & b.isNotNull()
    a2 = F.when(both, a)
    b2 = F.when(both, b)
    sxy = F.regr_sxy(b2, a2)
    sxx = F.regr_sxx(b2, a2)
    syy = F.regr_syy(b2, a2)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Value as level text: integers in decimal, text unchanged."""
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("long").cast("string") if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)) else c.cast("string")
