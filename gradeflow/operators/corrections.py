"""Corrections in newer sheets that a merge ignores, because the first write wins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.functions.text import python_float_text
from gradeflow.operators.common import key_text
from gradeflow.schemas import STORE_KEYS, STORE_SCHEMAS


def _as_text(c: Column, kind: str) -> Column:
    if kind == "double":
        return python_float_text(c)
    # Stored times have no zone; the first 19 characters are the date and time up to the second.
    return F.substring(c.cast("string"), 1, 19) if kind == "timestamp_ntz" else c.cast("string")


def ignored_corrections(stored: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """One row per stored key and column to which a sheet gives another value.

    ``loaded`` holds, per table name, what the sheets give, one row per key.  Keys on one side only are no
    corrections.  A missing note equals an empty one; other missing values equal only each other.
    """
    parts = []
    for name, sheet in loaded.items():
        keys = STORE_KEYS[name]
        kinds = {f.name: f.dataType.simpleString() for f in STORE_SCHEMAS[name] if f.name not in keys}
        both = stored[name].join(sheet.select(*keys, *[F.col(c).alias(f"_{c}") for c in kinds]), keys)
        found = []
        for c, kind in kinds.items():
            old, new = F.col(c), F.col(f"_{c}")
            if c == "notes":
                old, new = F.coalesce(old, F.lit("")), F.coalesce(new, F.lit(""))
            found.append(
                F.when(
                    ~old.eqNullSafe(new),
                    F.struct(F.lit(c).alias("column_name"), _as_text(old, kind).alias("stored_value"), _as_text(new, kind).alias("sheet_value")),
                )
            )
        parts.append(
            both.select(F.lit(name).alias("table_name"), key_text(*keys).alias("key_text"), F.inline(F.array_compact(F.array(*found))))
        )
    # Repeated stored rows give equal findings, which are far fewer than the rows.
    return reduce(DataFrame.unionByName, parts).distinct()
