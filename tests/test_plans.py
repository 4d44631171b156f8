"""Plan checks: nested loops and products only where every pair is asked for, and no Python outside the CSV file reader."""

import os

import pytest

from gradeflow import jobs
from gradeflow.operators import audit, common

BATCH_JOBS = [
    "group_exercise_summary", "student_exercise_breakdown", "student_overall_points",
    "late_feedback_submissions", "non_submitting_students", "student_submission_status",
    "students_without_feedback", "feedback_later_than", "feedback_later_than_reviewer", "feedback_score_below",
    "group_task_points", "group_net_total", "member_scores", "cli_points_summary", "cli_low_scores",
    "cli_later_than", "cli_without_feedback", "audit_constraints", "infer_grading_layout", "load_exercises",
    "load_groups", "load_persons", "load_ratings", "merge_latest_ratings", "load_tasks", "load_task_results",
    "load_group_malus", "load_person_malus", "quarantine_bad_rows", "sheets_to_overall_points",
    "sheets_to_submission_status", "status_after_feedback_update", "points_after_grading_merge",
]
# These return a row for every pair of a person or group and an exercise.
EVERY_PAIR = {
    "non_submitting_students", "student_submission_status", "sheets_to_submission_status",
    "status_after_feedback_update", "group_net_total", "member_scores", "cli_points_summary", "group_task_points",
}
FORBIDDEN = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def _plan(spark, df):
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_product_and_no_python(spark, data_root, name):
    plan = _plan(spark, getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for word in FORBIDDEN[2:] if name in EVERY_PAIR else FORBIDDEN:
        assert word not in plan, word


def test_the_check_sees_python_where_it_is(spark, data_root):
    # The CSV file reader is the one place that parses in Python, so its plan must show it.
    plan = _plan(spark, jobs.read_sheet_exports(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInPandas" in plan


@pytest.mark.parametrize("name", ["audit_constraints", "missing_but_submitted"])
def test_parts_hold_a_bounded_number_of_rows(spark, data_root, monkeypatch, name):
    folder = os.path.join(data_root, "sf0.001")
    expected = sorted(getattr(jobs, name)(spark, folder).collect())
    monkeypatch.setattr(common, "ROWS_PER_PART", 100)
    monkeypatch.setattr(audit, "ROWS_PER_PART", 100)
    df = getattr(jobs, name)(spark, folder)
    assert "REPARTITION_BY_NUM" in _plan(spark, df)
    assert sorted(df.collect()) == expected


def test_the_audit_reads_each_large_table_once(spark, data_root):
    plan = _plan(spark, jobs.audit_constraints(spark, os.path.join(data_root, "sf0.001")))
    for table in ("feedback", "task_results", "group_malus", "person_malus"):
        assert plan.count(f"/{table}.parquet]") == 1, table
