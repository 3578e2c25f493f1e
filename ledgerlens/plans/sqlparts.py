"""Text blocks for the DuckDB statements that state what some jobs return.

They restate the clean panel (valid ``YYYY-MM-DD`` dates, one row per
``statement_id``, NaN as NULL) and its long form in plain SQL, so a job's
result can be compared with an independent formulation over the same files.
"""

from __future__ import annotations

from ledgerlens.schema import CAT11, CAT12, MEASURES, TEXT_CODES, measure_type
from pyspark.sql import types as T

NUMERIC_NOT_CAT12 = [m for m in MEASURES if m not in CAT12]
NUMERIC_NOT_CAT11 = [m for m in MEASURES if m not in CAT11 and m not in TEXT_CODES]


def statements_cte(table: str, name: str = "stm") -> str:
    cols = ["customer_ID", "CAST(S_2 AS DATE) AS S_2", "statement_id"]
    for m in MEASURES:
        if isinstance(measure_type(m), T.FloatType):
            cols.append(f"CASE WHEN isfinite({m}) OR isinf({m}) THEN {m} END AS {m}")
        else:
            cols.append(m)
    return (
        f"{name} AS (SELECT {', '.join(cols)} FROM {table} "
        "WHERE regexp_full_match(S_2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "AND try_strptime(S_2, '%Y-%m-%d') IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY statement_id) = 1)"
    )


def long_cte(measures: list[str], source: str = "stm", name: str = "lng") -> str:
    """Numeric measures unpivoted to (customer_ID, S_2, statement_id, column_name, value)."""
    casts = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in measures)
    return (
        f"{name} AS (SELECT customer_ID, S_2, statement_id, column_name, value FROM "
        f"(SELECT customer_ID, S_2, statement_id, {casts} FROM {source}) "
        f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(measures)})))"
    )


def long_all_cte(source: str = "stm", name: str = "lng") -> str:
    """All 175 measures unpivoted: numeric ones in ``value``, text-coded
    ones in ``text_value``."""
    nums = [m for m in MEASURES if m not in TEXT_CODES]
    casts = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in nums)
    return (
        f"{name} AS (SELECT customer_ID, S_2, statement_id, column_name, value, CAST(NULL AS VARCHAR) AS text_value "
        f"FROM (SELECT customer_ID, S_2, statement_id, {casts} FROM {source}) "
        f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(nums)})) "
        "UNION ALL "
        "SELECT customer_ID, S_2, statement_id, column_name, CAST(NULL AS DOUBLE) AS value, text_value "
        f"FROM (SELECT customer_ID, S_2, statement_id, {', '.join(TEXT_CODES)} FROM {source}) "
        f"UNPIVOT INCLUDE NULLS (text_value FOR column_name IN ({', '.join(TEXT_CODES)})))"
    )


def in_list(names: list[str]) -> str:
    return "(" + ", ".join(f"'{n}'" for n in names) + ")"
