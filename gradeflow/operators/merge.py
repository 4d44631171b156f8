"""Deterministic merging of repeated loads.

Row order is data: the winner for a key is chosen by load order
``(source_seq, row_num)`` (sheet arrival order, then row position), never by
an unordered ``first`` or ``dropDuplicates``.  Winners are picked with
``min``/``max`` over a struct, which Spark aggregates partially on the map
side; a hot key (the demo account that sends a tenth of all form rows)
therefore collapses to one row per task before the shuffle.  Rows are sorted
for that, fastest by a first column with many values, so groups come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Load order of grid rows: sheet arrival order, then row position.  The sheet
# id only breaks ties between sheets that arrived with the same sequence.
LOAD_ORDER = ("source_seq", "row_num", "source_id")


def _groups_first(keys: Sequence[str]) -> list[str]:
    return sorted(keys, key=lambda k: k != "group_id")


def first_in_load_order(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the earliest row in load order (first write wins)."""
    order = [F.col(c) for c in LOAD_ORDER]
    winner = F.min(F.struct(*order, *[F.col(v).alias(v) for v in values])).alias("_first")
    return df.groupBy(*_groups_first(keys)).agg(winner).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def latest_first(time_col: str, *values: Column, priority: str | None = None) -> Column:
    """A struct that is greatest for the row that :func:`latest_in_time` keeps; its time is ``_t``."""
    fields = [F.col(time_col).alias("_t")]
    if priority is not None:
        fields.append(F.col(priority).alias("_p"))
    fields += [
        (-F.coalesce(F.col("source_seq"), F.lit(0))).alias("_s"),
        (-F.coalesce(F.col("row_num"), F.lit(0))).alias("_r"),
    ]
    return F.struct(*fields, *values)


def latest_in_time(
    df: DataFrame, keys: Sequence[str], time_col: str, values: Sequence[str], priority: str | None = None
) -> DataFrame:
    """One row per key: the row with the greatest time; only a strictly newer time replaces.

    Among rows with the same greatest time, a higher ``priority`` wins first
    (stored rows over new ones), then the earliest row in load order.
    """
    winner = F.max(latest_first(time_col, *[F.col(v).alias(v) for v in values], priority=priority)).alias("_latest")
    out = df.groupBy(*_groups_first(keys)).agg(winner)
    return out.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def insert_if_absent(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows unchanged (identical repeats once) plus incoming rows whose key is not stored.

    ``incoming`` must already hold one row per key.  A stored value is never
    corrected by a later load; reloading the same input changes nothing.
    """
    cols = current.columns
    stored = current.distinct()
    added = incoming.select(*cols).join(current.select(*keys), list(keys), "left_anti")
    return stored.unionByName(added)


def added_rows(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The incoming rows that ``insert_if_absent`` would add."""
    return incoming.select(*current.columns).join(current.select(*keys), list(keys), "left_anti")
