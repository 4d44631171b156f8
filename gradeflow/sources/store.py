"""The course store: eight Parquet tables in one folder, written as snapshots.

Parquet has no multi-table transaction, so every refresh writes a new
snapshot folder and publishes it last, by writing a small ``_published``
marker once every table is complete.  Readers take the newest published
snapshot; a stopped run leaves an unpublished folder nobody reads, and a
rerun simply writes a new snapshot.  Fact tables are partitioned by
exercise so per-exercise queries prune folders.  A snapshot may replace only
some exercises of its fact tables, or only add rows to a table; the rest is read from where it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gradeflow.schemas import DERIVED_SCHEMAS, PARTITIONED_BY_EXERCISE, STORE_SCHEMAS

MARKER = "_published"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One store table with its declared schema and column order."""
    schema = STORE_SCHEMAS.get(name) or DERIVED_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*schema.fieldNames())


def read_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    names = list(STORE_SCHEMAS) if names is None else names
    return {n: read_table(spark, folder, n) for n in names}


def new_snapshot(root: str) -> str:
    """A fresh snapshot folder below ``root``; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, snapshot: str, name: str) -> None:
    writer = df.write.mode("overwrite")
    if name in PARTITIONED_BY_EXERCISE:
        writer = writer.partitionBy("exercise_num")
    writer.parquet(table_path(snapshot, name))


_MARKER = "snapshot string, published_at timestamp_ntz, tables string, exercises array<bigint>, added array<string>"


def publish(spark: SparkSession, snapshot: str, tables, exercises: list[int] | None = None, added=()) -> None:
    """Mark a snapshot complete; only published snapshots are ever read as the store.

    ``exercises`` names those that the snapshot replaces; without it, it replaces whole tables.  The tables
    ``added`` hold rows to add to the stored ones.
    """
    marker = spark.createDataFrame(
        [(snapshot, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), ",".join(sorted(tables)), exercises, sorted(added))], _MARKER
    )
    marker.coalesce(1).write.mode("overwrite").json(f"{snapshot}/{MARKER}")


# Table writes of one snapshot submitted to Spark at the same time.
CONCURRENT_WRITES = 4


def write_snapshot(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    quarantine: DataFrame | None = None,
    exercises: list[int] | None = None,
    added=(),
) -> str:
    """Write ``tables`` (and rejected rows) to a new snapshot, then publish it; returns its folder.

    The tables are independent Spark jobs, so they are submitted from a few
    threads at once and share the cluster instead of queueing behind each
    other.  The snapshot is published only after every write has succeeded;
    the first failure is raised and leaves the snapshot unpublished.

    With ``exercises``, the tables hold the new rows of these exercises only,
    and stored rows of all other exercises stay in force.  All stored rows of
    the tables named in ``added`` stay in force.
    """
    snapshot = new_snapshot(root)
    writes = [lambda n=name, df=df: write_table(df, snapshot, n) for name, df in tables.items()]
    if quarantine is not None:
        writes.append(lambda: quarantine.write.mode("overwrite").parquet(table_path(snapshot, "quarantine")))
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()
    publish(spark, snapshot, tables, exercises, added)
    return snapshot


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest published snapshot below ``root``, or None when there is none."""
    try:
        markers = spark.read.schema(_MARKER).json(f"{root.rstrip('/')}/*/{MARKER}")
        row = markers.orderBy(F.col("snapshot").desc()).select("snapshot").first()
    except AnalysisException:
        return None
    return None if row is None else row["snapshot"]


def _markers(spark: SparkSession, root: str) -> list:
    """The published snapshots below ``root``, newest first."""
    try:
        markers = spark.read.schema(_MARKER).json(f"{root.rstrip('/')}/*/{MARKER}").collect()
    except AnalysisException:
        return []
    return sorted(markers, key=lambda r: r["snapshot"], reverse=True)


def _holds(marker, name: str) -> bool:
    return name in (marker["tables"] or "").split(",")


def is_current(spark: SparkSession, root: str, derived: str, sources) -> bool:
    """Whether the store has the derived table and none of its source tables changed without it."""
    for m in _markers(spark, root):
        if _holds(m, derived):
            return True
        if any(_holds(m, name) for name in sources):
            return False
    return False


def open_store(spark: SparkSession, root: str, names=None, base: str | None = None) -> dict[str, DataFrame]:
    """The tables of the newest published snapshot, or of ``base`` when there are no snapshots.

    A table missing from the newest snapshot (a partial refresh such as a
    roster update) is read from the newest earlier snapshot that has it,
    then from ``base``, the folder of the tables before any refresh (``root`` itself by default).
    """
    names = list(STORE_SCHEMAS) if names is None else names
    markers = _markers(spark, root)

    def newest(name: str) -> DataFrame:
        parts, replaced = [], set()
        versions = [(m["snapshot"], m["exercises"], name in (m["added"] or ())) for m in markers if _holds(m, name)]
        for folder, exercises, adds in [*versions, (base or root, None, False)]:
            if exercises is not None and replaced.issuperset(exercises):
                continue
            rows = read_table(spark, folder, name)
            parts.append(rows.filter(~F.col("exercise_num").isin(*replaced)) if replaced else rows)
            if adds:
                continue
            if exercises is None:
                break
            replaced |= set(exercises)
        return reduce(DataFrame.unionByName, parts)

    return {n: newest(n) for n in names}
