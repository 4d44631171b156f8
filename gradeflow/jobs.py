"""Ready-to-run jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the grids (``calendar_rows``,
``roster_rows``, ``form_rows``, ``grading_rows``) and the stored course
tables as ``<name>.parquet``.  Jobs that write (store refreshes, reports,
exports, streams) write below the session's shared checkpoint folder, in a
fresh folder per run, and return what they read back.  Parameterised
queries use the fixed parameters named in their docstrings; the underlying
operators take any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeflow.operators import feedback as fb
from gradeflow.operators import corrections, ingest, points, reports
from gradeflow.operators.audit import audit_constraints as _audit
from gradeflow.operators.layout import infer_grading_layout as _layout
from gradeflow.operators.quarantine import quarantine_bad_rows as _quarantine
from gradeflow.plans import commands, pipelines, store_jobs
from gradeflow.session import materialize, work_dir
from gradeflow.sources import grids as grid_io
from gradeflow.sources import store
from gradeflow.streaming import ratings as streams

# Parameters of the parameterised queries.
EXERCISE = 3
CUTOFF = "2025-04-30 23:59:59"
CUTOFF_DAY = "2025-05-01"
SCORE_THRESHOLD = 3
REPORT_GROUP = 2


def _grid(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return grid_io.read_grid(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return store.read_table(spark, data_dir, name)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [_table(spark, data_dir, n) for n in names]


# ------------------------------------------------------------ store queries

def group_exercise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and exercise: task sum, group malus and net points."""
    tr, gm = _tables(spark, data_dir, "task_results", "group_malus")
    return points.group_exercise_summary(tr, gm)


def student_exercise_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student and exercise: group net points, personal malus and their sum."""
    p, tr, gm, pm = _tables(spark, data_dir, "persons", "task_results", "group_malus", "person_malus")
    return points.student_exercise_breakdown(p, points.group_exercise_summary(tr, gm), pm)


def student_overall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's total points over all exercises, 0 with nothing graded."""
    p, tr, gm, pm = _tables(spark, data_dir, "persons", "task_results", "group_malus", "person_malus")
    return points.overall_points_from_tables(p, tr, gm, pm)


def late_feedback_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings made on a day after the due day, with the reviewer's name and mail."""
    f, e, p = _tables(spark, data_dir, "feedback", "exercises", "persons")
    return fb.late_feedback_submissions(f, e, p)


def non_submitting_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student and exercise without any stored rating by the student."""
    p, e, f = _tables(spark, data_dir, "persons", "exercises", "feedback")
    return fb.non_submitting_students(p, e, f)


def student_submission_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and missing peer-feedback submissions in one list."""
    f, e, p = _tables(spark, data_dir, "feedback", "exercises", "persons")
    return fb.submission_status_from_tables(f, e, p)


def students_without_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and mail of students with no rating for exercise 3."""
    p, f = _tables(spark, data_dir, "persons", "feedback")
    return fb.students_without_feedback(p, f, EXERCISE)


def feedback_later_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole groups of raters of exercise 3 after 2025-04-30 23:59:59."""
    p, f = _tables(spark, data_dir, "persons", "feedback")
    return fb.feedback_later_than(p, f, CUTOFF, EXERCISE, scope="group")


def feedback_later_than_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole groups of raters of exercise 3 from 2025-05-01 onwards."""
    p, f = _tables(spark, data_dir, "persons", "feedback")
    return fb.feedback_later_than(p, f, CUTOFF_DAY, EXERCISE, scope="group")


def feedback_later_than_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters of exercise 3 after 2025-04-30 23:59:59."""
    p, f = _tables(spark, data_dir, "persons", "feedback")
    return fb.feedback_later_than(p, f, CUTOFF, EXERCISE, scope="reviewer")


def feedback_score_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of exercise 3 below 3 with both people's names and mails."""
    p, f = _tables(spark, data_dir, "persons", "feedback")
    return fb.feedback_score_below(p, f, SCORE_THRESHOLD, EXERCISE)


def feedback_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and spread of the ratings each member received, next to their teammates' mean."""
    return fb.feedback_score_distribution(*_tables(spark, data_dir, "persons", "feedback"))


def late_share_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exercise and group, how many ratings came late and how many are missing."""
    return fb.late_share_per_group(*_tables(spark, data_dir, "feedback", "exercises", "persons"))


def missing_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task results still missing for groups with members, which point totals count as zero."""
    return points.missing_grades(*_tables(spark, data_dir, "tasks", "persons", "task_results"))


def group_task_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task points and notes of every exercise and group pair."""
    e, g, tr = _tables(spark, data_dir, "exercises", "course_groups", "task_results")
    return reports.group_task_points(e, g, tr)


def group_net_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task total, group malus and group total of every exercise and group pair."""
    e, g, tr, gm = _tables(spark, data_dir, "exercises", "course_groups", "task_results", "group_malus")
    return reports.group_net_total(e, g, tr, gm)


def member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal malus and individual score of every member for every exercise."""
    tables = _tables(spark, data_dir, "exercises", "course_groups", "persons", "task_results", "group_malus", "person_malus")
    return reports.member_scores(*tables)


def render_group_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed points summary of every group for every exercise, written as keyed documents."""
    tables = _tables(spark, data_dir, "exercises", "course_groups", "persons", "task_results", "group_malus", "person_malus")
    return reports.write_reports(reports.render_group_reports(*tables), work_dir(spark, "group_reports"))


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys, missing required values and orphans of the stored tables."""
    return _audit(store.read_tables(spark, data_dir))


def register_course_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored tables and derived views for SQL; lists them with row counts."""
    return commands.register_course_views(spark, store.read_tables(spark, data_dir))


# ----------------------------------------------------------------- commands

def cli_points_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points_summary command for exercise 3 and group 2."""
    p, tr, gm, pm = _tables(spark, data_dir, "persons", "task_results", "group_malus", "person_malus")
    return commands.points_summary(spark, p, tr, gm, pm, EXERCISE, REPORT_GROUP)


def cli_low_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The less_than command: ratings of exercise 3 below 3 as lines."""
    p, f = _tables(spark, data_dir, "persons", "feedback")
    return commands.low_scores_lines(p, f, SCORE_THRESHOLD, EXERCISE)


def cli_later_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later_than command: exercise 3 after 2025-04-30 23:59:59 as lines."""
    p, f = _tables(spark, data_dir, "persons", "feedback")
    return commands.later_than_lines(p, f, CUTOFF, EXERCISE)


def cli_without_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The without_feedback command: students without a rating for exercise 3 as lines."""
    p, f = _tables(spark, data_dir, "persons", "feedback")
    return commands.without_feedback_lines(p, f, EXERCISE)


def students_to_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students without feedback, with late feedback or with low ratings for exercise 3, asked through SQL functions."""
    for name, df in zip(("persons", "feedback"), _tables(spark, data_dir, "persons", "feedback")):
        df.createOrReplaceTempView(name)
    commands.register_course_functions(spark)
    return commands.students_to_contact(spark, SCORE_THRESHOLD, CUTOFF, EXERCISE)


# ------------------------------------------------------------------ loaders

def read_sheet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all four grids as one CSV file per sheet, then read every file back into grids."""
    out = work_dir(spark, "sheet_exports")
    parts = [_grid(spark, data_dir, n) for n in ("calendar_rows", "roster_rows", "form_rows", "grading_rows")]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    grid_io.write_sheet_exports(union, out)
    return grid_io.read_sheet_exports(spark, out)


def infer_grading_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise, task count, member count and block extents of every grading tab."""
    return _layout(_grid(spark, data_dir, "grading_rows"))


def grading_layout_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of grading tabs from an export that leaves out blank rows."""
    return _layout(_grid(spark, data_dir, "grading_gap_rows"))


def load_exercises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date and deadline per exercise from the calendar sheet."""
    return ingest.load_exercises(_grid(spark, data_dir, "calendar_rows"))


def load_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group number of the roster sheets."""
    return ingest.load_groups(_grid(spark, data_dir, "roster_rows"))


def load_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person per group and slot from the roster sheets."""
    return ingest.load_persons(_grid(spark, data_dir, "roster_rows"))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual ratings of every form response, before merging."""
    return ingest.load_ratings(_grid(spark, data_dir, "form_rows"))


def merge_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest rating per exercise, group, rater and ratee over all form sheets."""
    return ingest.merge_latest_ratings(ingest.load_ratings(_grid(spark, data_dir, "form_rows")))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each rating with the time it was in force."""
    return ingest.rating_history(ingest.load_ratings(_grid(spark, data_dir, "form_rows")))


def load_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task list of each graded exercise from the grading tabs."""
    return ingest.load_tasks(_grid(spark, data_dir, "grading_rows"))


def load_task_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per exercise, task and group from the grading tabs."""
    return ingest.load_task_results(_grid(spark, data_dir, "grading_rows"))


def tutorial_grading_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grading tab's mean points per task next to the other tabs' of the exercise."""
    return points.tutorial_grading_comparison(ingest.task_results_with_tab(_grid(spark, data_dir, "grading_rows")))


def load_group_malus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group penalties from the grading tabs."""
    return ingest.load_group_malus(_grid(spark, data_dir, "grading_rows"))


def load_person_malus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal penalties from the member blocks of the grading tabs."""
    return ingest.load_person_malus(_grid(spark, data_dir, "grading_rows"))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid row a loader rejects, with the reason."""
    g = {n: _grid(spark, data_dir, n) for n in ("calendar_rows", "roster_rows", "form_rows", "grading_rows")}
    return _quarantine(g["calendar_rows"], g["roster_rows"], g["form_rows"], g["grading_rows"])


# ------------------------------------------------------- store maintenance

def rebuild_course_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the eight tables from the four grids, as a new published snapshot."""
    g = {n: _grid(spark, data_dir, n) for n in ("calendar_rows", "roster_rows", "form_rows", "grading_rows")}
    return store_jobs.rebuild_course_store(
        spark, g["calendar_rows"], g["roster_rows"], g["form_rows"], g["grading_rows"], work_dir(spark, "course_store")
    )


def strict_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh that takes each sheet wholly or not at all; returns which were taken and the first bad row of the others."""
    g = [_grid(spark, data_dir, n) for n in ("calendar_rows", "roster_rows", "form_rows", "grading_rows")]
    return store_jobs.rebuild_strictly(spark, *g, work_dir(spark, "course_store"))


def update_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the roster export into stored groups and persons; returns the new persons."""
    cg, p = _tables(spark, data_dir, "course_groups", "persons")
    return store_jobs.update_roster(spark, cg, p, _grid(spark, data_dir, "roster_rows"), work_dir(spark, "course_store"))


def update_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the form sheets into stored ratings; returns the new feedback table."""
    f = _table(spark, data_dir, "feedback")
    return store_jobs.update_feedback(spark, f, _grid(spark, data_dir, "form_rows"), work_dir(spark, "course_store"))


def merge_grading_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload grading tabs into stored grading tables; returns counts per table."""
    t, tr, gm, pm = _tables(spark, data_dir, "tasks", "task_results", "group_malus", "person_malus")
    return store_jobs.merge_grading_into_store(
        spark, t, tr, gm, pm, _grid(spark, data_dir, "grading_rows"), work_dir(spark, "course_store")
    )


def merge_calendar_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar exercises to the stored exercises; returns the new exercises table."""
    e = _table(spark, data_dir, "exercises")
    return store_jobs.merge_calendar_into_store(
        spark, e, _grid(spark, data_dir, "calendar_rows"), work_dir(spark, "course_store")
    )


def update_store_then_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the roster and form sheets into one store, reopen it and print the four commands from it.

    The parameters are those of the single commands.
    """
    root = work_dir(spark, "course_store")
    store_jobs.update_store(spark, root, data_dir, _grid(spark, data_dir, "roster_rows"), _grid(spark, data_dir, "form_rows"))
    return commands.printed_commands(spark, store.open_store(spark, root, base=data_dir), SCORE_THRESHOLD, CUTOFF, EXERCISE, REPORT_GROUP)


def replace_exercise_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored grades of every exercise that the grading tabs cover; shows points before and after."""
    return pipelines.grades_before_and_after(spark, data_dir, _grid(spark, data_dir, "grading_rows"), work_dir(spark, "course_store"))


def update_point_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the grades of the tabs that the store lacks and return every student's total from the updated totals."""
    root = work_dir(spark, "course_store")
    store_jobs.add_grades(spark, root, data_dir, _grid(spark, data_dir, "grading_rows"))
    now = store.open_store(spark, root, ["persons", "point_totals"], data_dir)
    return points.overall_points_from_totals(now["persons"], now["point_totals"])


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values that newer calendar, roster and grading sheets give differently and an update leaves alone."""
    grading = _grid(spark, data_dir, "grading_rows")
    layout = materialize(_layout(grading))
    loaded = {
        "exercises": load_exercises(spark, data_dir),
        "persons": load_persons(spark, data_dir),
        "task_results": ingest.load_task_results(grading, layout),
        "group_malus": ingest.load_group_malus(grading, layout),
        "person_malus": ingest.load_person_malus(grading, layout),
    }
    return corrections.ignored_corrections(store.read_tables(spark, data_dir, loaded), loaded)


# ------------------------------------------------------------- end to end

def sheets_to_overall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's total points straight from roster and grading exports."""
    return pipelines.sheets_to_overall_points(_grid(spark, data_dir, "roster_rows"), _grid(spark, data_dir, "grading_rows"))


def sheets_to_submission_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and missing submissions straight from calendar, roster and form exports."""
    return pipelines.sheets_to_submission_status(
        _grid(spark, data_dir, "calendar_rows"), _grid(spark, data_dir, "roster_rows"), _grid(spark, data_dir, "form_rows")
    )


def missing_but_submitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students listed as missing although a form response carries their name, with the id they typed."""
    return pipelines.sheets_to_missing_but_submitted(
        _grid(spark, data_dir, "calendar_rows"), _grid(spark, data_dir, "roster_rows"), _grid(spark, data_dir, "form_rows")
    )


def sheets_to_group_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points summaries of every group and exercise straight from the exports, written as keyed documents."""
    rendered = pipelines.sheets_to_group_reports(
        _grid(spark, data_dir, "calendar_rows"), _grid(spark, data_dir, "roster_rows"), _grid(spark, data_dir, "grading_rows")
    )
    return reports.write_reports(rendered, work_dir(spark, "group_reports"))


def sheets_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint audit of the tables a rebuild loads from all exports."""
    g = {n: _grid(spark, data_dir, n) for n in ("calendar_rows", "roster_rows", "form_rows", "grading_rows")}
    return pipelines.sheets_constraint_audit(
        spark, g["calendar_rows"], g["roster_rows"], g["form_rows"], g["grading_rows"], work_dir(spark, "audited_store")
    )


def status_after_feedback_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and missing submissions after upserting the form sheets into stored ratings."""
    f, e, p = _tables(spark, data_dir, "feedback", "exercises", "persons")
    return pipelines.status_after_feedback_update(f, _grid(spark, data_dir, "form_rows"), e, p)


def points_after_grading_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored student's total points after reloading the grading tabs."""
    p, t, tr, gm, pm = _tables(spark, data_dir, "persons", "tasks", "task_results", "group_malus", "person_malus")
    return pipelines.points_after_grading_merge(p, t, tr, gm, pm, _grid(spark, data_dir, "grading_rows"))


# --------------------------------------------------------------- streaming

def _form_rows_source(data_dir: str, name: str = "form_rows") -> str:
    # A streaming file source watches a folder or a glob; this glob matches
    # exactly one table of the folder.
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the form rows through the rating merge until all are consumed; returns the merged table."""
    run = work_dir(spark, "rating_stream")
    queries = streams.start_rating_upsert(spark, _form_rows_source(data_dir), f"{run}/out", f"{run}/checkpoint")
    for q in queries:
        q.awaitTermination()
    return streams.read_merged_ratings(spark, f"{run}/out")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the form rows and their three later arrivals; returns every rejected row with its reason."""
    run = work_dir(spark, "form_quarantine")
    names = ("form_rows", "form_arrivals_1", "form_arrivals_2", "form_arrivals_3")
    streams.start_quarantine(
        spark, {n: _form_rows_source(data_dir, n) for n in names}, f"{run}/out", f"{run}/checkpoint"
    ).awaitTermination()
    return streams.read_stream_quarantine(spark, f"{run}/out")


def stream_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the form rows through the late-submission alerts; returns all alerts raised."""
    run = work_dir(spark, "late_alerts")
    q = streams.start_late_alerts(
        spark, _form_rows_source(data_dir), _table(spark, data_dir, "exercises"), f"{run}/out", f"{run}/checkpoint"
    )
    q.awaitTermination()
    return streams.read_late_alerts(spark, f"{run}/out")
