import datetime as dt

import pytest
import sheets

from gradeflow.operators import feedback as fb
from gradeflow.operators import ingest
from gradeflow.plans import pipelines


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def loaded(spark):
    g = sheets.grading(spark)
    r = sheets.roster(spark)
    return {
        "exercises": ingest.load_exercises(sheets.calendar(spark)),
        "course_groups": ingest.load_groups(r),
        "persons": ingest.load_persons(r),
        "feedback": ingest.merge_latest_ratings(ingest.load_ratings(sheets.form(spark))),
        "task_results": ingest.load_task_results(g),
        "group_malus": ingest.load_group_malus(g),
        "person_malus": ingest.load_person_malus(g),
    }


def test_late_submissions_use_calendar_days(loaded):
    late = fb.late_feedback_submissions(loaded["feedback"], loaded["exercises"], loaded["persons"])
    assert rows(late, "name", "feedback_submission_time") == [("Ada", dt.datetime(2025, 5, 2))]


def test_missing_and_status(loaded):
    missing = fb.non_submitting_students(loaded["persons"], loaded["exercises"], loaded["feedback"])
    assert rows(missing, "exercise_num", "name") == [
        (2, "Cy"), (2, "Dee"), (2, "Fay"), (3, "Ada"), (3, "Ben"), (3, "Cy"), (3, "Dee"), (3, "Fay"), (3, "Gus")
    ]
    status = fb.submission_status_from_tables(loaded["feedback"], loaded["exercises"], loaded["persons"])
    assert status.count() == 10
    assert status.filter("submission_status = 'Late Submission'").count() == 1


def test_students_without_feedback(loaded):
    assert rows(fb.students_without_feedback(loaded["persons"], loaded["feedback"], 2), "name") == [
        ("Cy",), ("Dee",), ("Fay",)
    ]
    assert fb.students_without_feedback(loaded["persons"], loaded["feedback"], 99).count() == 6


def test_feedback_later_than_scopes_and_cutoffs(loaded):
    p, f = loaded["persons"], loaded["feedback"]
    assert rows(fb.feedback_later_than(p, f, "2025-05-01 23:59:59", 2), "name") == [("Ada",), ("Ben",), ("Cy",)]
    assert rows(fb.feedback_later_than(p, f, "2025-05-01 23:59:59", 2, scope="reviewer"), "name") == [("Ada",)]
    assert rows(fb.feedback_later_than(p, f, "2025-05-02", 2), "name") == [("Ada",), ("Ben",), ("Cy",)]
    assert fb.feedback_later_than(p, f, "2025-05-02 00:00:00", 2).count() == 0
    with pytest.raises(ValueError):
        fb.feedback_later_than(p, f, "02.05.2025", 2)


def test_feedback_score_below_keeps_self_ratings(loaded):
    out = fb.feedback_score_below(loaded["persons"], loaded["feedback"], 3, 2)
    assert rows(out, "reviewer_name", "reviewee_name", "score") == [("Ben", "Cy", 1.0), ("Gus", "Gus", 2.5)]


def test_sheets_to_overall_points(spark):
    out = pipelines.sheets_to_overall_points(sheets.roster(spark), sheets.grading(spark))
    assert rows(out, "name", "final_total_achieved_points")[-1] == ("Gus", 0.0)
    assert out.count() == 6


GOLDEN = """Summary for Group 31 - Exercise 5
============================================================

Task Points:
  Task 1: 7.5 points
  Task 2: 0.0 points | Notes: nothing handed in

Group Malus: 1.25 points | Notes: bonus for the demo

Members and Individual Scores:
  Noor (B)
    Individual Malus: -2.0 points | Notes: absent
    → Total Points: 6.75

  Tomasz (D)
    Individual Malus: 0 points
    → Total Points: 8.75"""
