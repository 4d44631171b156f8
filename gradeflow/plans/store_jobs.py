"""Store maintenance: full rebuild and incremental merges, each written as a new snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators import ingest
from gradeflow.operators.layout import GROUP_BLOCK_START, MEMBER_BLOCK_START, infer_grading_layout
from gradeflow.operators.merge import added_rows, insert_if_absent, latest_in_time
from gradeflow.operators.points import add_points, points_by_owner
from gradeflow.operators.quarantine import judge_sheets, quarantine_bad_rows
from gradeflow.schemas import STORE_KEYS, STORE_SCHEMAS
from gradeflow.session import materialize, materialize_columns, work_dir
from gradeflow.sources import store


def load_all(
    calendar_rows: DataFrame, roster_rows: DataFrame, form_rows: DataFrame, grading_rows: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The eight tables a full rebuild loads from the four grids, and the rejected rows.

    The grading rows with the layout of their tab feed three loaders and the
    quarantine, the parsed form rows feed the ratings and the quarantine, and
    each is a separate write; both are computed once and stored.
    """
    layout = materialize(infer_grading_layout(grading_rows))
    grading_rows = materialize_columns(ingest.place_grading_rows(grading_rows, layout))
    responses = materialize(ingest.parse_form_responses(form_rows))
    tables = _tables_of(calendar_rows, roster_rows, responses, grading_rows, layout)
    rejects = quarantine_bad_rows(calendar_rows, roster_rows, None, grading_rows, layout, responses)
    return tables, rejects


def _tables_of(
    calendar_rows: DataFrame, roster_rows: DataFrame, responses: DataFrame, grading_rows: DataFrame, layout: DataFrame
) -> dict[str, DataFrame]:
    """The eight tables from the sheets, with form responses parsed and the grading layout known."""
    tables = {
        "exercises": ingest.load_exercises(calendar_rows),
        "course_groups": ingest.load_groups(roster_rows),
        "persons": ingest.load_persons(roster_rows),
        "feedback": ingest.merge_latest_ratings(responses),
        "tasks": ingest.load_tasks(grading_rows, layout),
        "task_results": ingest.load_task_results(grading_rows, layout),
        "group_malus": ingest.load_group_malus(grading_rows, layout),
        "person_malus": ingest.load_person_malus(grading_rows, layout),
    }
    return {n: df.select(*STORE_SCHEMAS[n].fieldNames()) for n, df in tables.items()}


def _row_counts(spark: SparkSession, snapshot: str, names) -> DataFrame:
    parts = [
        store.read_table(spark, snapshot, n).groupBy().count().select(F.lit(n).alias("table_name"), F.col("count").alias("row_count"))
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def rebuild_course_store(
    spark: SparkSession,
    calendar_rows: DataFrame,
    roster_rows: DataFrame,
    form_rows: DataFrame,
    grading_rows: DataFrame,
    store_root: str,
) -> DataFrame:
    """Full refresh from the four grids; the previous store plays no part.

    Writes the eight tables and the rejected rows to a new snapshot, publishes
    it, and returns (table_name, row_count) read back from the written tables.
    """
    tables, rejects = load_all(calendar_rows, roster_rows, form_rows, grading_rows)
    snapshot = store.write_snapshot(spark, store_root, tables, rejects)
    return _row_counts(spark, snapshot, list(tables))


def rebuild_strictly(
    spark: SparkSession, calendar_rows: DataFrame, roster_rows: DataFrame, form_rows: DataFrame, grading_rows: DataFrame, store_root: str
) -> DataFrame:
    """Full refresh that takes each sheet, and each block of a grading tab, wholly or not at all.

    One bad row refuses its sheet or block, good rows included, so a later sheet can supply the same keys; the
    others load as usual.  Returns the verdicts of :func:`judge_sheets` after the new snapshot is published.
    """
    layout = materialize(infer_grading_layout(grading_rows))
    responses = materialize(ingest.parse_form_responses(form_rows))
    rejects = materialize(quarantine_bad_rows(calendar_rows, roster_rows, None, grading_rows, layout, responses))
    # read back from files, whose size tells Spark that the verdicts are small enough to copy to every task
    path = f"{work_dir(spark, 'sheet_verdicts')}/verdicts.parquet"
    judge_sheets({"calendar_rows": calendar_rows, "roster_rows": roster_rows, "form_rows": form_rows}, layout, rejects).write.parquet(path)
    verdicts = spark.read.parquet(path)

    def accepted(rows: DataFrame, grid: str) -> DataFrame:
        return rows.join(verdicts.filter(~F.col("accepted") & (F.col("grid") == grid)), "source_id", "left_anti")

    tables = _tables_of(
        accepted(calendar_rows, "calendar_rows"), accepted(roster_rows, "roster_rows"), accepted(responses, "form_rows"),
        grading_rows, _accepted_blocks(layout, verdicts),
    )
    store.write_snapshot(spark, store_root, tables, rejects)
    return verdicts


def _accepted_blocks(layout: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The grading layout with refused blocks empty."""
    ok = {part: F.bool_or((F.col("part") == part) & F.col("accepted")).alias(f"_{part}") for part in ("groups", "members")}
    tabs = verdicts.filter(F.col("grid") == "grading_rows").groupBy("source_id").agg(*ok.values())
    groups, members = F.col("_groups"), F.col("_members")
    # a group block without an end runs on into the member block
    own_rows = F.least("n_group_rows", F.lit(MEMBER_BLOCK_START - GROUP_BLOCK_START))
    return layout.join(tabs, "source_id").withColumns({
        "n_tasks": F.when(groups, F.col("n_tasks")).otherwise(0),
        "n_group_rows": F.when(groups & members, F.col("n_group_rows")).when(groups, own_rows).otherwise(0),
        "n_member_rows": F.when(members, F.col("n_member_rows")).otherwise(0),
    }).drop("_groups", "_members")


def update_roster(
    spark: SparkSession, course_groups: DataFrame, persons: DataFrame, roster_rows: DataFrame, store_root: str
) -> DataFrame:
    """Merge a roster export into groups and persons; first write wins, corrections are ignored.

    Returns the new persons table, read back from the published snapshot.
    """
    groups_new = insert_if_absent(course_groups, ingest.load_groups(roster_rows), STORE_KEYS["course_groups"])
    persons_new = insert_if_absent(persons, ingest.load_persons(roster_rows), STORE_KEYS["persons"])
    rejects = quarantine_bad_rows(roster_rows=roster_rows)
    snapshot = store.write_snapshot(spark, store_root, {"course_groups": groups_new, "persons": persons_new}, rejects)
    return store.read_table(spark, snapshot, "persons")


def upsert_ratings(feedback: DataFrame, ratings: DataFrame) -> DataFrame:
    """Newest rating per key over stored rows and new ratings.

    Only a strictly newer time replaces; on equal times a stored row beats
    new ones, and among new ones the first in load order wins.  Stored rows
    carry no load position, so they sort before any new row.  Takes new
    ratings, or the parsed responses that give them, which merge faster.
    """
    if "slots" in ratings.columns:
        return ingest.merge_with_stored(ratings, feedback)
    keys = STORE_KEYS["feedback"]
    stored = feedback.select(
        *keys, "score", "created_at", F.lit(1).alias("_stored"),
        F.lit(None).cast("bigint").alias("source_seq"), F.lit(None).cast("bigint").alias("row_num"),
    )
    new = ratings.select(
        *keys, "score", "created_at", F.lit(0).alias("_stored"), "source_seq", "row_num"
    )
    merged = latest_in_time(stored.unionByName(new), keys, "created_at", ["score", "created_at"], priority="_stored")
    return merged.select(*keys, "score", "created_at")


def update_feedback(spark: SparkSession, feedback: DataFrame, form_rows: DataFrame, store_root: str) -> DataFrame:
    """Upsert feedback form sheets into stored ratings; returns the new feedback table."""
    responses = materialize_columns(ingest.parse_form_responses(form_rows))
    merged = upsert_ratings(feedback, responses)
    rejects = quarantine_bad_rows(form_responses=responses)
    snapshot = store.write_snapshot(spark, store_root, {"feedback": merged}, rejects)
    return store.read_table(spark, snapshot, "feedback")


def add_people(spark: SparkSession, root: str, base: str, roster_rows: DataFrame) -> None:
    """Add the groups and persons of a roster export that the store below ``root`` lacks; only they are written."""
    loaded = {"course_groups": ingest.load_groups(roster_rows), "persons": ingest.load_persons(roster_rows)}
    stored = store.open_store(spark, root, list(loaded), base)
    new = {name: added_rows(stored[name], rows, STORE_KEYS[name]) for name, rows in loaded.items()}
    store.write_snapshot(spark, root, new, quarantine_bad_rows(roster_rows=roster_rows), added=list(new))


def refresh_feedback(spark: SparkSession, root: str, base: str, form_rows: DataFrame) -> None:
    """Merge feedback forms into the store below ``root``, newest rating first, as :func:`upsert_ratings` does.

    Only the exercises that the forms rate are read and written; the ratings of all others stay where they are.
    """
    responses = materialize_columns(ingest.parse_form_responses(form_rows))
    # as many rows as the course has exercises
    rated = sorted(r.exercise_num for r in ingest.reviewers_of(responses).select("exercise_num").distinct().collect())
    stored = store.open_store(spark, root, ["feedback"], base)["feedback"].filter(F.col("exercise_num").isin(rated))
    rejects = quarantine_bad_rows(form_responses=responses)
    store.write_snapshot(spark, root, {"feedback": upsert_ratings(stored, responses)}, rejects, exercises=rated)


def update_store(spark: SparkSession, root: str, base: str, roster_rows: DataFrame, form_rows: DataFrame) -> None:
    """Merge a roster export and then feedback forms into the store below ``root``, writing only what they change.

    Each update starts from the store as the one before left it and publishes its own snapshot, so a stopped
    update leaves the previous state readable.  ``base`` holds the tables from before the first update.
    """
    add_people(spark, root, base, roster_rows)
    refresh_feedback(spark, root, base, form_rows)


def replace_exercise_grades(spark: SparkSession, grading_rows: DataFrame, store_root: str) -> None:
    """Replace the grades of every exercise that the tabs cover, and of no other.

    Unlike a merge this corrects stored values, and rows that the tabs no
    longer have go.  Only these exercises are written; until the new snapshot
    is published, the old grades stay in force.
    """
    layout = materialize(infer_grading_layout(grading_rows))
    # as many rows as the course has exercises
    covered = sorted(r.exercise_num for r in layout.select("exercise_num").distinct().collect() if r.exercise_num is not None)
    tables = {
        "tasks": ingest.load_tasks(grading_rows, layout),
        "task_results": ingest.load_task_results(grading_rows, layout),
        "group_malus": ingest.load_group_malus(grading_rows, layout),
        "person_malus": ingest.load_person_malus(grading_rows, layout),
    }
    rejects = quarantine_bad_rows(grading_rows=grading_rows, grading_layout=layout)
    store.write_snapshot(spark, store_root, tables, rejects, exercises=covered)


def merge_grading(
    tasks: DataFrame, task_results: DataFrame, group_malus: DataFrame, person_malus: DataFrame, grading_rows: DataFrame, layout: DataFrame
) -> dict[str, DataFrame]:
    """The four grading tables with the rows that the tabs add; stored rows always win."""
    incoming = {
        "tasks": (tasks, ingest.load_tasks(grading_rows, layout)),
        "task_results": (task_results, ingest.load_task_results(grading_rows, layout)),
        "group_malus": (group_malus, ingest.load_group_malus(grading_rows, layout)),
        "person_malus": (person_malus, ingest.load_person_malus(grading_rows, layout)),
    }
    return {name: insert_if_absent(cur, new, STORE_KEYS[name]) for name, (cur, new) in incoming.items()}


def merge_grading_into_store(
    spark: SparkSession,
    tasks: DataFrame,
    task_results: DataFrame,
    group_malus: DataFrame,
    person_malus: DataFrame,
    grading_rows: DataFrame,
    store_root: str,
) -> DataFrame:
    """Reload grading tabs into the four grading tables; returns (table_name, row_count, added_count)."""
    layout = materialize(infer_grading_layout(grading_rows))
    merged = merge_grading(tasks, task_results, group_malus, person_malus, grading_rows, layout)
    rejects = quarantine_bad_rows(grading_rows=grading_rows, grading_layout=layout)
    snapshot = store.write_snapshot(spark, store_root, merged, rejects)
    current = {"tasks": tasks, "task_results": task_results, "group_malus": group_malus, "person_malus": person_malus}
    parts = []
    for name, cur in current.items():
        keys = STORE_KEYS[name]
        written = store.read_table(spark, snapshot, name).distinct()
        stored_keys = cur.select(*keys).distinct().withColumn("_stored", F.lit(True))
        flagged = written.join(stored_keys, keys, "left")
        parts.append(
            flagged.groupBy().agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum(F.when(F.col("_stored").isNull(), 1).otherwise(0)).cast("bigint").alias("added_count"),
            ).select(F.lit(name).alias("table_name"), "row_count", "added_count")
        )
    return reduce(DataFrame.unionByName, parts)


def add_grades(spark: SparkSession, root: str, base: str, grading_rows: DataFrame) -> None:
    """Add the grades that the store below ``root`` lacks, and their points to the stored totals.

    Stored rows stay as they are, so only new rows are written, and only their sums are added to
    ``point_totals``.  The totals are counted afresh only where a change of the grades has left them behind.
    ``base`` holds the tables from before the first update.
    """
    names = ["tasks", "task_results", "group_malus", "person_malus"]
    stored, graded = store.open_store(spark, root, names, base), names[1:]
    if store.is_current(spark, root, "point_totals", graded):
        totals = store.open_store(spark, root, ["point_totals"])["point_totals"]
    else:
        totals = points_by_owner(*(stored[n] for n in graded))
    layout = materialize(infer_grading_layout(grading_rows))
    loaders = (ingest.load_tasks, ingest.load_task_results, ingest.load_group_malus, ingest.load_person_malus)
    new = {n: materialize(added_rows(stored[n], load(grading_rows, layout), STORE_KEYS[n])) for n, load in zip(names, loaders)}
    tables = new | {"point_totals": add_points(totals, points_by_owner(*(new[n] for n in graded)))}
    store.write_snapshot(spark, root, tables, quarantine_bad_rows(grading_rows=grading_rows, grading_layout=layout), added=names)


def merge_calendar_into_store(spark: SparkSession, exercises: DataFrame, calendar_rows: DataFrame, store_root: str) -> DataFrame:
    """Add exercises of a calendar export without changing stored dates; returns the new exercises table."""
    merged = insert_if_absent(exercises, ingest.load_exercises(calendar_rows), STORE_KEYS["exercises"])
    rejects = quarantine_bad_rows(calendar_rows=calendar_rows)
    snapshot = store.write_snapshot(spark, store_root, {"exercises": merged}, rejects)
    return store.read_table(spark, snapshot, "exercises")


# Reference SQL (DuckDB) of the store refreshes: NOT EXISTS for "first write
# wins" and a ranking window for the rating upsert, over the stored tables
# and the grids registered under their names.
def _insert_if_absent_sql(table: str, loader_sql: str) -> str:
    cols = ", ".join(STORE_SCHEMAS[table].fieldNames())
    match = " AND ".join(f"s.{k} = i.{k}" for k in STORE_KEYS[table])
    return f"""
SELECT * FROM (SELECT DISTINCT {cols} FROM {table}) AS stored
UNION ALL
SELECT {cols} FROM ({loader_sql}) AS i WHERE NOT EXISTS (SELECT 1 FROM {table} s WHERE {match})
"""


UPDATE_ROSTER_SQL = _insert_if_absent_sql("persons", ingest.LOAD_PERSONS_SQL)
MERGE_CALENDAR_INTO_STORE_SQL = _insert_if_absent_sql("exercises", ingest.LOAD_EXERCISES_SQL)

UPDATE_FEEDBACK_SQL = f"""
WITH candidates AS (
    SELECT exercise_num, group_id, reviewer_id, reviewee_id, score, created_at,
           0 AS arrival, 0 AS source_seq, 0 AS row_num, '' AS source_id
    FROM (SELECT DISTINCT * FROM feedback) AS stored
    UNION ALL
    SELECT exercise_num, group_id, reviewer_id, reviewee_id, score, created_at, 1, source_seq, row_num, source_id
    FROM ({ingest.LOAD_RATINGS_SQL}) AS new_ratings
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY exercise_num, group_id, reviewer_id, reviewee_id
        ORDER BY created_at DESC, arrival, source_seq, row_num, source_id) AS rn
    FROM candidates
)
SELECT exercise_num, group_id, reviewer_id, reviewee_id, score, created_at FROM ranked WHERE rn = 1
"""

_GRADING_LOADERS_SQL = {
    "tasks": ingest.LOAD_TASKS_SQL,
    "task_results": ingest.LOAD_TASK_RESULTS_SQL,
    "group_malus": ingest.LOAD_GROUP_MALUS_SQL,
    "person_malus": ingest.LOAD_PERSON_MALUS_SQL,
}
MERGED_GRADING_SQL = {name: _insert_if_absent_sql(name, sql) for name, sql in _GRADING_LOADERS_SQL.items()}


def _grading_counts_sql(name: str) -> str:
    match = " AND ".join(f"s.{k} = i.{k}" for k in STORE_KEYS[name])
    added = f"SELECT * FROM ({_GRADING_LOADERS_SQL[name]}) AS i WHERE NOT EXISTS (SELECT 1 FROM {name} s WHERE {match})"
    return (
        f"SELECT '{name}' AS table_name, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({MERGED_GRADING_SQL[name]}) AS m) AS d) AS row_count, "
        f"(SELECT count(*) FROM ({added}) AS a) AS added_count"
    )


MERGE_GRADING_INTO_STORE_SQL = "\nUNION ALL\n".join(_grading_counts_sql(n) for n in _GRADING_LOADERS_SQL)

REBUILD_COURSE_STORE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) AS t) AS row_count"
    for name, sql in {
        "exercises": ingest.LOAD_EXERCISES_SQL,
        "course_groups": ingest.LOAD_GROUPS_SQL,
        "persons": ingest.LOAD_PERSONS_SQL,
        "feedback": ingest.MERGE_LATEST_RATINGS_SQL,
        **_GRADING_LOADERS_SQL,
    }.items()
)
