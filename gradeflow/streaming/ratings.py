"""Streaming rating merge and late-submission alerts.

Form rows arrive as Parquet files in the grid shape.  The merge keeps the
newest rating per (exercise, group, rater, ratee) in Spark's state store: a
streaming ``max`` over ``(created_at, -source_seq, -row_num, score)``, which
is exactly the batch rule (greatest time; on a tie the first row in load
order) and therefore independent of batch boundaries.  No watermark is used,
so a rating is never dropped for arriving late, however old its time.

Each micro-batch emits the keys it changed; ``foreachBatch`` writes them to
``changes/epoch=<id>`` with an overwrite, so a retried batch rewrites the
same folder and nothing is repeated.  The merged table is the newest change
per key over all epochs (:func:`read_merged_ratings`) and is readable after
every batch.  So that reads stay bounded, every so many epochs are folded into
one base table.  Rejected rows go to a Parquet sink as they arrive.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from gradeflow.operators import ingest
from gradeflow.operators.quarantine import quarantine_bad_rows
from gradeflow.schemas import GRID, QUARANTINE

KEY = ingest.FEEDBACK_KEY


def _source(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Form rows as a stream."""
    reader = spark.readStream.schema(GRID)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_rating_upsert(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fold_every: int = 100,
) -> list[StreamingQuery]:
    """Start the merge stream and the quarantine stream; returns both queries.

    After every ``fold_every`` epochs, their changes are folded into a base table.
    """
    rows = _source(spark, source, max_files_per_trigger)
    ratings = ingest.load_ratings(rows)
    latest = ratings.groupBy(*KEY).agg(
        F.max(
            F.struct(
                F.col("created_at").alias("_t"),
                (-F.col("source_seq")).alias("_s"),
                (-F.col("row_num")).alias("_r"),
                F.col("score").alias("score"),
            )
        ).alias("_w")
    ).select(*KEY, F.col("_w.score").alias("score"), F.col("_w._t").alias("created_at"))

    changes = f"{out_dir}/changes"

    def write_changes(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/epoch={epoch_id}")
        if (epoch_id + 1) % fold_every == 0:
            _fold(batch.sparkSession, out_dir, epoch_id)

    merge_q = _trigger(
        latest.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{checkpoint_dir}/merge"),
        available_now,
    ).start()
    rejects = quarantine_bad_rows(form_rows=rows)
    quarantine_q = _trigger(
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
        available_now,
    ).start()
    return [merge_q, quarantine_q]


_CHANGE = (
    "exercise_num bigint, group_id bigint, reviewer_id string, reviewee_id string, score double, created_at timestamp_ntz, epoch bigint"
)
_FOLD = "upto bigint, folder string"


def _newest_changes(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The newest change of every key: from the last base table (of an epoch ``before`` this one) and the epochs after it."""
    upto, parts = -1, []
    try:
        folds = spark.read.schema(_FOLD).json(f"{out_dir}/folds")
        last = (folds if before is None else folds.filter(F.col("upto") < before)).orderBy(F.desc("upto")).first()
    except AnalysisException:  # nothing folded yet
        last = None
    if last:
        upto = last.upto
        parts.append(spark.read.schema(_CHANGE).parquet(last.folder))
    try:
        parts.append(spark.read.schema(_CHANGE).parquet(f"{out_dir}/changes").filter(F.col("epoch") > upto))
    except AnalysisException:  # no batch has ended yet
        parts.append(spark.createDataFrame([], _CHANGE))
    newest = F.max(F.struct("epoch", "score", "created_at")).alias("_n")
    return reduce(DataFrame.unionByName, parts).groupBy(*KEY).agg(newest).select(*KEY, "_n.score", "_n.created_at", "_n.epoch")


def _fold(spark: SparkSession, out_dir: str, epoch_id: int) -> None:
    """Write all changes up to this epoch as one base table, then announce it.

    A fold that stops halfway is never announced, so readers go on with the one before; a repeated batch folds
    again into a folder of its own.
    """
    folder = f"{out_dir}/bases/{uuid.uuid4().hex}"
    _newest_changes(spark, out_dir, before=epoch_id).write.parquet(folder)
    spark.createDataFrame([(epoch_id, folder)], _FOLD).coalesce(1).write.mode("append").json(f"{out_dir}/folds")


def read_merged_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged rating table: for every key, its value from the newest epoch that changed it; empty before the first."""
    return _newest_changes(spark, out_dir).drop("epoch")


def read_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(f"{out_dir}/quarantine")


def start_quarantine(
    spark: SparkSession, sources: dict[str, str], out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Collect the rejected form rows of several sources, given as {name: path}, in one stream.

    Every row is judged by itself, so neither the order of arrival nor the batches matter; the file sink
    commits each batch exactly once.  :func:`read_stream_quarantine` reads the result after any batch.
    """
    rejects = [
        ingest.form_rejects(ingest.parse_form_responses(_source(spark, path, max_files_per_trigger))).select(F.lit(name).alias("grid"), "source_id", "row_num", "cells", "reason")
        for name, path in sources.items()
    ]
    return _trigger(
        reduce(DataFrame.unionByName, rejects)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
        available_now,
    ).start()


def start_late_alerts(
    spark: SparkSession,
    source: str,
    exercises: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream: one alert per distinct late (exercise, group, rater, time).

    The calendar is a static table joined to each batch.  De-duplication
    keeps the alert keys in the state store without a watermark, so an alert
    is emitted once even across restarts and however late it arrives; the
    file sink commits each batch exactly once.
    """
    rows = _source(spark, source, max_files_per_trigger)
    due = exercises.select("exercise_num", "due_date")
    alerts = (
        ingest.load_ratings(rows)
        .join(due, "exercise_num")
        .filter(F.to_date("created_at") > F.to_date("due_date"))
        .select("exercise_num", "group_id", "reviewer_id", "created_at", "due_date")
        .dropDuplicates(["exercise_num", "group_id", "reviewer_id", "created_at"])
    )
    return _trigger(
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/alerts")
        .option("checkpointLocation", f"{checkpoint_dir}/alerts"),
        available_now,
    ).start()


def read_late_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(
        "exercise_num bigint, group_id bigint, reviewer_id string, created_at timestamp_ntz, due_date timestamp_ntz"
    ).parquet(f"{out_dir}/alerts")


# Reference SQL (DuckDB) of the streams' final state after the whole input:
# the rating merge equals the batch merge, and the alerts are the distinct
# late ratings of known exercises.
RATING_UPSERT_FINAL_SQL = ingest.MERGE_LATEST_RATINGS_SQL
LATE_ALERTS_FINAL_SQL = f"""
SELECT DISTINCT r.exercise_num, r.group_id, r.reviewer_id, r.created_at, e.due_date
FROM ({ingest.LOAD_RATINGS_SQL}) AS r JOIN exercises e ON r.exercise_num = e.exercise_num
WHERE CAST(r.created_at AS DATE) > CAST(e.due_date AS DATE)
"""
