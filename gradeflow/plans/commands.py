"""The command-style queries (points summary, low scores, later than, without feedback) and SQL views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators.feedback import (
    feedback_later_than,
    feedback_score_below,
    late_feedback_submissions,
    non_submitting_students,
    parse_cutoff,
    student_submission_status,
    students_without_feedback,
)
from gradeflow.operators.points import group_exercise_summary, student_exercise_breakdown, student_overall_points
from gradeflow.operators.reports import delimited_lines, render_group_reports


def points_summary(
    spark: SparkSession,
    persons: DataFrame,
    task_results: DataFrame,
    group_malus: DataFrame,
    person_malus: DataFrame,
    exercise_num: int,
    group_id: int,
) -> DataFrame:
    """The printed summary of one group for one exercise, from whatever rows are stored for it.

    It is produced even when the exercise or group is unknown to the
    calendar or roster.  Filters on the pair reach the Parquet scans.
    """
    pair = spark.createDataFrame([(int(exercise_num), int(group_id))], "exercise_num bigint, group_id bigint")
    e, g = F.lit(int(exercise_num)), F.lit(int(group_id))
    at_pair = (F.col("exercise_num") == e) & (F.col("group_id") == g)
    return render_group_reports(
        None,
        None,
        persons.filter(F.col("group_id") == g),
        task_results.filter(at_pair),
        group_malus.filter(at_pair),
        person_malus.filter(at_pair),
        pairs=pair,
    )


def low_scores_lines(persons: DataFrame, feedback: DataFrame, score: float, exercise_num: int) -> DataFrame:
    """Ratings below a threshold as comma-separated lines (the ``less_than`` command)."""
    return delimited_lines(feedback_score_below(persons, feedback, score, exercise_num))


def later_than_lines(persons: DataFrame, feedback: DataFrame, cutoff, exercise_num: int) -> DataFrame:
    """People tied to feedback after a cutoff as comma-separated lines (the ``later_than`` command).

    The cutoff is checked before any data is read.
    """
    parse_cutoff(cutoff)
    return delimited_lines(feedback_later_than(persons, feedback, cutoff, exercise_num, scope="group"))


def without_feedback_lines(persons: DataFrame, feedback: DataFrame, exercise_num: int) -> DataFrame:
    """Name and mail of students without a rating as comma-separated lines (the ``without_feedback`` command)."""
    return delimited_lines(students_without_feedback(persons, feedback, exercise_num))


def printed_commands(spark: SparkSession, tables: dict[str, DataFrame], score: float, cutoff, exercise_num: int, group_id: int) -> DataFrame:
    """What the four commands print for one exercise of a store: one row (command, line) per line or whole report."""
    people, ratings = tables["persons"], tables["feedback"]
    report = points_summary(
        spark, people, tables["task_results"], tables["group_malus"], tables["person_malus"], exercise_num, group_id
    )
    printed = {
        "less_than": low_scores_lines(people, ratings, score, exercise_num),
        "later_than": later_than_lines(people, ratings, cutoff, exercise_num),
        "without_feedback": without_feedback_lines(people, ratings, exercise_num),
        "points_summary": report.select(F.col("report").alias("line")),
    }
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("command"), "line") for name, df in printed.items()])


# SQL names of the eight stored tables and the six derived views.
TABLE_VIEWS = ("course_groups", "persons", "exercises", "tasks", "feedback", "task_results", "group_malus", "person_malus")
DERIVED_VIEWS = (
    "GroupExerciseSummary",
    "StudentExerciseBreakdown",
    "StudentOverallPoints",
    "LateFeedbackSubmissions",
    "NonSubmittingStudents",
    "StudentSubmissionStatus",
)


def register_course_views(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register the eight tables and six derived views as temp views for ad-hoc SQL.

    Returns one row per view with its name, kind and row count, computed by
    SQL over the registered views.
    """
    for name in TABLE_VIEWS:
        tables[name].createOrReplaceTempView(name)
    summary = group_exercise_summary(tables["task_results"], tables["group_malus"])
    breakdown = student_exercise_breakdown(tables["persons"], summary, tables["person_malus"])
    late = late_feedback_submissions(tables["feedback"], tables["exercises"], tables["persons"])
    missing = non_submitting_students(tables["persons"], tables["exercises"], tables["feedback"])
    derived = {
        "GroupExerciseSummary": summary,
        "StudentExerciseBreakdown": breakdown,
        "StudentOverallPoints": student_overall_points(tables["persons"], breakdown),
        "LateFeedbackSubmissions": late,
        "NonSubmittingStudents": missing,
        "StudentSubmissionStatus": student_submission_status(late, missing),
    }
    for name, df in derived.items():
        df.createOrReplaceTempView(name)
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, '{kind}' AS kind, COUNT(*) AS row_count FROM {name}")
        for kind, names in (("table", TABLE_VIEWS), ("view", DERIVED_VIEWS))
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


_PEOPLE_SQL = "(SELECT DISTINCT group_id, member_id, name, mail FROM persons)"
_LATER_SQL = f"""
SELECT DISTINCT p.name, p.mail, f.created_at FROM feedback f JOIN {_PEOPLE_SQL} p ON {{match}}
WHERE f.exercise_num = for_exercise AND f.created_at > cutoff"""
# Name: (parameters, columns, query).  Arguments reach the Parquet scans as filters.
SQL_FUNCTIONS = {
    "students_without_feedback": (
        "for_exercise BIGINT",
        "name STRING, mail STRING",
        f"""
SELECT p.name, p.mail FROM {_PEOPLE_SQL} p
LEFT ANTI JOIN (SELECT group_id, reviewer_id FROM feedback WHERE exercise_num = for_exercise) f
    ON f.group_id = p.group_id AND f.reviewer_id = p.member_id""",
    ),
    "feedback_later_than": (
        "cutoff TIMESTAMP_NTZ, for_exercise BIGINT", "name STRING, mail STRING, created_at TIMESTAMP_NTZ", _LATER_SQL.format(match="f.group_id = p.group_id"),
    ),
    "feedback_by_reviewer_later_than": (
        "cutoff TIMESTAMP_NTZ, for_exercise BIGINT",
        "name STRING, mail STRING, created_at TIMESTAMP_NTZ",
        _LATER_SQL.format(match="f.group_id = p.group_id AND f.reviewer_id = p.member_id"),
    ),
    "feedback_score_below": (
        "threshold DOUBLE, for_exercise BIGINT",
        "reviewer_name STRING, reviewer_mail STRING, reviewee_name STRING, reviewee_mail STRING, score DOUBLE",
        f"""
SELECT r.name, r.mail, e.name, e.mail, f.score
FROM (SELECT DISTINCT * FROM feedback WHERE exercise_num = for_exercise AND score < threshold) f
JOIN {_PEOPLE_SQL} r ON r.group_id = f.group_id AND r.member_id = f.reviewer_id
JOIN {_PEOPLE_SQL} e ON e.group_id = f.group_id AND e.member_id = f.reviewee_id""",
    ),
}


def register_course_functions(spark: SparkSession) -> None:
    """Make the questions with parameters callable from SQL, as in ``SELECT * FROM students_without_feedback(3)``.

    They read the views ``persons`` and ``feedback``, which :func:`register_course_views` registers.
    """
    for name, (parameters, columns, query) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE({columns}) RETURN {query}")


def students_to_contact(spark: SparkSession, score: float, cutoff: str, exercise_num: int) -> DataFrame:
    """Who to write to about one exercise, asked in SQL: one row (reason, name, mail) per student and reason."""
    return spark.sql(
        """
        SELECT 'no feedback' AS reason, name, mail FROM students_without_feedback(:exercise)
        UNION SELECT 'late feedback', name, mail FROM feedback_by_reviewer_later_than(CAST(:cutoff AS TIMESTAMP_NTZ), :exercise)
        UNION SELECT 'low rating received', reviewee_name, reviewee_mail FROM feedback_score_below(:score, :exercise)
        """,
        args={"exercise": exercise_num, "cutoff": cutoff, "score": float(score)},
    )
