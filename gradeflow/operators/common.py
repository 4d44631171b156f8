"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_every_exercise(df: DataFrame, exercises: DataFrame) -> DataFrame:
    """Pair every row of ``df`` with every exercise: the result is rows x exercises by definition.

    Spark checks the calendar's size itself and copies it to every task if it is small.
    """
    return df.crossJoin(exercises)


def key_text(*cols: str):
    """Key values as plain text joined by '|'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


# Rows that one task sorts or counts at a time.
ROWS_PER_PART = 500_000


def in_parts(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` of ``n_rows`` rows dealt out by ``keys``, so that a task's memory does not grow with the table.

    Spark sizes parts by their compressed bytes; short values that repeat pack many millions of rows into one part.
    """
    parts = -(-n_rows // ROWS_PER_PART)
    return df.repartition(parts, *keys) if parts > 1 else df
