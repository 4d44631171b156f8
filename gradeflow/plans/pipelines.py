"""End-to-end jobs: from the sheets (or the store plus new sheets) straight to results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators import audit, ingest, reports
from gradeflow.operators.audit import audit_constraints
from gradeflow.operators.feedback import WHITE_SPACE, late_and_missing_exercises, missing_but_submitted, submission_status_from_tables
from gradeflow.operators.layout import infer_grading_layout
from gradeflow.operators.points import group_exercise_summary, overall_points_from_tables, student_exercise_breakdown
from gradeflow.operators.reports import render_group_reports
from gradeflow.plans.store_jobs import load_all, merge_grading, replace_exercise_grades, upsert_ratings
from gradeflow.schemas import GRID_TABLES
from gradeflow.session import materialize
from gradeflow.sources import store
from gradeflow.sources.grids import read_csv_folder


def sheets_to_overall_points(roster_rows: DataFrame, grading_rows: DataFrame) -> DataFrame:
    """Every loaded student's total points, as after a full rebuild from the roster and grading tabs."""
    layout = infer_grading_layout(grading_rows)
    return overall_points_from_tables(
        ingest.load_persons(roster_rows),
        ingest.load_task_results(grading_rows, layout),
        ingest.load_group_malus(grading_rows, layout),
        ingest.load_person_malus(grading_rows, layout),
    )


def sheets_to_submission_status(calendar_rows: DataFrame, roster_rows: DataFrame, form_rows: DataFrame) -> DataFrame:
    """Late and missing peer-feedback submissions, as after a full rebuild from calendar, roster and forms."""
    ratings = materialize(ingest.merge_latest_ratings(ingest.parse_form_responses(form_rows)))
    return submission_status_from_tables(ratings, ingest.load_exercises(calendar_rows), ingest.load_persons(roster_rows))


def sheets_to_missing_but_submitted(calendar_rows: DataFrame, roster_rows: DataFrame, form_rows: DataFrame) -> DataFrame:
    """Students who count as missing although a form response carries their name, from calendar, roster and forms."""
    reviewers = ingest.reviewers_of(ingest.parse_form_responses(form_rows))
    return missing_but_submitted(form_rows, materialize(ingest.load_persons(roster_rows)), ingest.load_exercises(calendar_rows), reviewers)


def sheets_to_group_reports(calendar_rows: DataFrame, roster_rows: DataFrame, grading_rows: DataFrame) -> DataFrame:
    """Printed points summaries of every group for every exercise, from calendar, roster and grading tabs."""
    layout = infer_grading_layout(grading_rows)
    return render_group_reports(
        ingest.load_exercises(calendar_rows),
        ingest.load_groups(roster_rows),
        ingest.load_persons(roster_rows),
        ingest.load_task_results(grading_rows, layout),
        ingest.load_group_malus(grading_rows, layout),
        ingest.load_person_malus(grading_rows, layout),
    )


def sheets_constraint_audit(
    spark: SparkSession,
    calendar_rows: DataFrame,
    roster_rows: DataFrame,
    form_rows: DataFrame,
    grading_rows: DataFrame,
    store_root: str,
) -> DataFrame:
    """The constraint audit of the eight tables a full rebuild loads from the four grids.

    The audit reads every table several times, once per rule.  The loaded
    tables are therefore written once, as a rebuild snapshot below
    ``store_root``, and audited from there instead of re-parsing the sheets
    for every rule; the snapshot also leaves the audited tables inspectable.
    """
    tables, rejects = load_all(calendar_rows, roster_rows, form_rows, grading_rows)
    snapshot = store.write_snapshot(spark, store_root, tables, rejects)
    return audit_constraints(store.read_tables(spark, snapshot))


def students_from_csv(spark: SparkSession, folder: str, listing: DataFrame, store_root: str) -> DataFrame:
    """From a folder of exported CSV files to every student's points and late and missing exercises.

    ``listing`` has a row per file to load: source_id (the file's name without its ending), kind (calendar_rows,
    roster_rows, form_rows or grading_rows), source_seq (the order of loading) and, for forms, exercise_num.  The
    loaded tables and the rejected rows are kept as a snapshot below ``store_root``.
    """
    sheets = materialize(read_csv_folder(spark, folder, listing))
    calendar, roster, form, grading = (sheets.filter(F.col("kind") == kind).drop("kind") for kind in GRID_TABLES)
    tables, rejects = load_all(calendar, roster, form, grading.drop("exercise_num"))
    loaded = store.read_tables(spark, store.write_snapshot(spark, store_root, tables, rejects))
    points = overall_points_from_tables(*(loaded[n] for n in ("persons", "task_results", "group_malus", "person_malus")))
    return points.join(late_and_missing_exercises(loaded["feedback"], loaded["exercises"], loaded["persons"]), ["group_id", "member_id"])


def grades_before_and_after(spark: SparkSession, base: str, grading_rows: DataFrame, store_root: str) -> DataFrame:
    """Replace the grades that the tabs cover; return each student's points per exercise before and after.

    ``base`` holds the store's tables from before its first snapshot.
    """
    keys = ["group_id", "member_id", "name", "mail", "exercise_num"]

    def points(name: str) -> DataFrame:
        now = store.open_store(spark, store_root, ["persons", "task_results", "group_malus", "person_malus"], base)
        summary = group_exercise_summary(now["task_results"], now["group_malus"])
        return student_exercise_breakdown(now["persons"], summary, now["person_malus"]).select(*keys, F.col("student_net_points_for_exercise").alias(name))

    before = points("points_before")
    replace_exercise_grades(spark, grading_rows, store_root)
    return before.join(points("points_after"), keys, "full")


def status_after_feedback_update(
    feedback: DataFrame, form_rows: DataFrame, exercises: DataFrame, persons: DataFrame
) -> DataFrame:
    """Late and missing submissions after upserting new form sheets into the stored ratings."""
    merged = materialize(upsert_ratings(feedback, ingest.parse_form_responses(form_rows)))
    return submission_status_from_tables(merged, exercises, persons)


def points_after_grading_merge(
    persons: DataFrame,
    tasks: DataFrame,
    task_results: DataFrame,
    group_malus: DataFrame,
    person_malus: DataFrame,
    grading_rows: DataFrame,
) -> DataFrame:
    """Every stored student's total points after reloading grading tabs into the store."""
    merged = merge_grading(tasks, task_results, group_malus, person_malus, grading_rows, infer_grading_layout(grading_rows))
    return overall_points_from_tables(persons, merged["task_results"], merged["group_malus"], merged["person_malus"])


def _over_loaded(tables: dict[str, str], query: str) -> str:
    """DuckDB SQL running ``query`` with some table names bound to the given loader queries."""
    ctes = ",\n".join(f"{name} AS (SELECT * FROM ({sql}) AS {name}_loaded)" for name, sql in tables.items())
    return f"WITH {ctes}\nSELECT * FROM ({query}) AS result"


# Reference SQL (DuckDB) of the end-to-end jobs: the store queries' SQL run on
# the loaders' SQL in place of the stored tables.
_LOADED_POINTS = {
    "persons": ingest.LOAD_PERSONS_SQL,
    "task_results": ingest.LOAD_TASK_RESULTS_SQL,
    "group_malus": ingest.LOAD_GROUP_MALUS_SQL,
    "person_malus": ingest.LOAD_PERSON_MALUS_SQL,
}
SHEETS_TO_GROUP_REPORTS_SQL = _over_loaded(
    {"exercises": ingest.LOAD_EXERCISES_SQL, "course_groups": ingest.LOAD_GROUPS_SQL, **_LOADED_POINTS},
    reports.RENDER_GROUP_REPORTS_SQL,
)
# DuckDB's upper() leaves the sharp s alone.
_NAME_KEY_SQL = f"upper(replace(trim({{}}, '{WHITE_SPACE}'), 'ß', 'SS'))"
MISSING_BUT_SUBMITTED_SQL = f"""
WITH people AS (
    SELECT *, {_NAME_KEY_SQL.format("name")} AS name_key, concat(group_id, member_id) AS id_text FROM ({ingest.LOAD_PERSONS_SQL}) AS p
),
responses AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(title, '([0-9]+)$', 1), '') AS BIGINT) AS exercise_num, source_id, row_num,
           coalesce(cells[2], '') AS typed_id, {_NAME_KEY_SQL.format("coalesce(cells[3], '')")} AS name_key
    FROM form_rows WHERE coalesce(cells[1], '') NOT IN ('', 'Timestamp')
),
missing AS (
    SELECT e.exercise_num, p.* FROM people p CROSS JOIN ({ingest.LOAD_EXERCISES_SQL}) AS e
    WHERE (e.exercise_num, p.group_id, p.member_id) NOT IN (SELECT (exercise_num, group_id, reviewer_id) FROM ({ingest.LOAD_RATINGS_SQL}) AS r)
)
SELECT m.exercise_num, m.group_id, m.member_id, m.name, m.mail, r.typed_id, r.source_id, r.row_num
FROM missing m JOIN responses r ON r.exercise_num = m.exercise_num AND r.name_key = m.name_key AND m.name_key <> ''
WHERE NOT EXISTS (SELECT 1 FROM people o WHERE o.name_key = r.name_key AND o.id_text = r.typed_id AND o.id_text <> m.id_text)
"""
SHEETS_CONSTRAINT_AUDIT_SQL = _over_loaded(
    {
        "exercises": ingest.LOAD_EXERCISES_SQL,
        "course_groups": ingest.LOAD_GROUPS_SQL,
        "feedback": ingest.MERGE_LATEST_RATINGS_SQL,
        "tasks": ingest.LOAD_TASKS_SQL,
        **_LOADED_POINTS,
    },
    audit.AUDIT_CONSTRAINTS_SQL,
)
