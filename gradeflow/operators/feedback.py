"""Peer-feedback analysis: late, missing and low ratings.

A rating is late when it was created on a calendar day after the due day:
23:59:59 on the due day is on time, the next second is late.  People are
matched to ratings on (group_id, member_id) exactly and case-sensitively.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.functions import cell, trailing_number
from gradeflow.operators.common import in_parts, with_every_exercise
from gradeflow.operators.ingest import form_response_rows

_DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_TIMESTAMP = re.compile(_DATE.pattern + r" ([0-9]{2}):([0-9]{2}):([0-9]{2})")


def parse_cutoff(cutoff) -> tuple[dt.datetime, bool]:
    """A cutoff as (moment, inclusive).

    ``YYYY-MM-DD HH:MM:SS`` (or a ``datetime``) means strictly after that
    moment; ``YYYY-MM-DD`` (or a ``date``) means at or after its midnight.  Any
    other form is refused before any data is read.
    """
    if isinstance(cutoff, dt.datetime):
        return cutoff.replace(tzinfo=None), False
    if isinstance(cutoff, dt.date):
        return dt.datetime(cutoff.year, cutoff.month, cutoff.day), True
    if isinstance(cutoff, str):
        m = _TIMESTAMP.fullmatch(cutoff)
        if m:
            return dt.datetime(*map(int, m.groups())), False
        m = _DATE.fullmatch(cutoff)
        if m:
            return dt.datetime(*map(int, m.groups())), True
    raise ValueError(f"cutoff must be 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD', got {cutoff!r}")


def _people(persons: DataFrame) -> DataFrame:
    return persons.select("group_id", "member_id", "name", "mail").distinct()


def late_feedback_submissions(feedback: DataFrame, exercises: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (exercise, reviewer, time) of ratings made on a day after the due day.

    The small calendar joins first and the late rows are de-duplicated before
    meeting ``persons``, so the people join sees each late time once.
    """
    due = exercises.select("exercise_num", "due_date").distinct()
    late = (
        feedback.select("exercise_num", "group_id", F.col("reviewer_id").alias("member_id"), "created_at")
        .join(due, "exercise_num")
        .filter(F.to_date("created_at") > F.to_date("due_date"))
        .distinct()
    )
    return late.join(_people(persons), ["group_id", "member_id"]).select(
        "exercise_num",
        "group_id",
        "member_id",
        "name",
        "mail",
        F.col("created_at").alias("feedback_submission_time"),
        "due_date",
    )


def non_submitting_students(persons: DataFrame, exercises: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every (person, exercise) for which the person stored no rating at all."""
    submitted = feedback.select("exercise_num", "group_id", F.col("reviewer_id").alias("member_id")).distinct()
    pairs = with_every_exercise(_people(persons), exercises.select("exercise_num", "due_date").distinct())
    return pairs.join(submitted, ["exercise_num", "group_id", "member_id"], "left_anti").select(
        "group_id", "member_id", "name", "mail", "exercise_num", "due_date"
    )


def missing_but_submitted(form_rows: DataFrame, persons: DataFrame, exercises: DataFrame, feedback: DataFrame) -> DataFrame:
    """Students without a rating for an exercise although a response to its form carries their name.

    One row per such student and response, with the id as typed.  Case and outer white space of names do not matter.
    A response with the exact id of a person of that name is theirs alone; any other may be by everyone so named.
    The search starts from the responses, so students never meet the whole calendar.  Responses that agree in
    exercise, name and id are judged once, and only then found again; a demo account may have sent a tenth of all.
    """
    name_key, key = F.upper(F.btrim("name", F.lit(WHITE_SPACE))), ["_name", "typed_id"]
    people = _people(persons).withColumns({"_name": name_key, "_id": F.concat(F.col("group_id").cast("string"), "member_id")}).filter("_name != ''")
    responses = (
        form_response_rows(form_rows)
        .select(trailing_number("title").alias("exercise_num"), cell("cells", 2).alias("name"), cell("cells", 1).alias("typed_id"), "source_id", "row_num")
        .withColumn("_name", name_key)
        .drop("name")
        .join(exercises.select("exercise_num").distinct(), "exercise_num", "left_semi")
    )
    n_rows, reviewer = form_rows.count(), ["exercise_num", "group_id", "member_id"]
    kinds = in_parts(responses.select("exercise_num", *key), n_rows, *key).distinct()
    owners = people.withColumnRenamed("_id", "typed_id")
    own = kinds.join(owners, key)
    stray = kinds.join(owners, key, "left_anti").join(people.drop("_id"), "_name")
    submitted = in_parts(feedback.select("exercise_num", "group_id", F.col("reviewer_id").alias("member_id")), n_rows, *reviewer).distinct()
    missing = own.unionByName(stray).join(submitted, reviewer, "left_anti")
    return in_parts(responses, n_rows, "exercise_num", *key).join(missing, ["exercise_num", *key]).select(
        "exercise_num", "group_id", "member_id", "name", "mail", "typed_id", "source_id", "row_num"
    )


def late_and_missing_exercises(feedback: DataFrame, exercises: DataFrame, persons: DataFrame) -> DataFrame:
    """Per person, how many exercises have a late rating by them, and how many none at all.

    Ratings are first reduced to one row per person and exercise, so people never meet the whole calendar.
    """
    due = exercises.select("exercise_num", "due_date").distinct()
    late = F.max((F.to_date("created_at") > F.to_date("due_date")).cast("bigint")).alias("_late")
    rated = feedback.join(due, "exercise_num").groupBy("group_id", F.col("reviewer_id").alias("member_id"), "exercise_num").agg(late)
    per_person = rated.groupBy("group_id", "member_id").agg(F.sum("_late").alias("_late"), F.count(F.lit(1)).alias("_rated"))
    every = due.agg(F.count_distinct("exercise_num")).scalar()
    return _people(persons).join(per_person, ["group_id", "member_id"], "left").select(
        "group_id", "member_id", F.coalesce("_late", F.lit(0)).alias("late_exercises"), (every - F.coalesce("_rated", F.lit(0))).alias("missing_exercises")
    )


def late_share_per_group(feedback: DataFrame, exercises: DataFrame, persons: DataFrame) -> DataFrame:
    """Per exercise and group with members: expected, submitted, late and missing ratings, and the late share.

    Every member is to rate every member, themselves included.  Ratings by or for vacant slots count nowhere.
    """
    members = persons.select("group_id", "member_id").distinct()
    due = exercises.select("exercise_num", "due_date").distinct()
    rows = feedback.join(due, "exercise_num").groupBy("exercise_num", "group_id", "reviewer_id", "reviewee_id").agg(
        F.max((F.to_date("created_at") > F.to_date("due_date")).cast("bigint")).alias("_late")
    )
    for role in ("reviewer_id", "reviewee_id"):
        rows = rows.join(members.withColumnRenamed("member_id", role), ["group_id", role], "left_semi")
    given = rows.groupBy("exercise_num", "group_id").agg(F.count(F.lit(1)).alias("_submitted"), F.sum("_late").alias("_late"))
    groups = with_every_exercise(members.groupBy("group_id").agg((F.count(F.lit(1)) * F.count(F.lit(1))).alias("n_expected")), due.select("exercise_num").distinct())
    submitted, late = (F.coalesce(c, F.lit(0)) for c in ("_submitted", "_late"))
    return groups.join(given, ["exercise_num", "group_id"], "left").select(
        "exercise_num", "group_id", "n_expected", submitted.alias("n_submitted"), late.alias("n_late"),
        (F.col("n_expected") - submitted).alias("n_missing"), F.when(submitted > 0, late / submitted).alias("late_share"),
    )


LATE_SHARE_PER_GROUP_SQL = """
WITH pairs AS (
    SELECT DISTINCT a.group_id, a.member_id AS reviewer_id, b.member_id AS reviewee_id
    FROM persons a JOIN persons b ON a.group_id = b.group_id
),
marked AS (
    SELECT e.exercise_num, p.group_id, p.reviewer_id, p.reviewee_id, count(f.score) > 0 AS given,
           coalesce(bool_or(CAST(f.created_at AS DATE) > CAST(e.due_date AS DATE)), false) AS late
    FROM exercises e CROSS JOIN pairs p
    LEFT JOIN feedback f ON f.exercise_num = e.exercise_num AND f.group_id = p.group_id
        AND f.reviewer_id = p.reviewer_id AND f.reviewee_id = p.reviewee_id
    GROUP BY ALL
)
SELECT exercise_num, group_id, count(*) AS n_expected, count(*) FILTER (given) AS n_submitted, count(*) FILTER (late) AS n_late,
       count(*) FILTER (NOT given) AS n_missing, count(*) FILTER (late) / nullif(count(*) FILTER (given), 0) AS late_share
FROM marked GROUP BY exercise_num, group_id
"""


def student_submission_status(late: DataFrame, missing: DataFrame) -> DataFrame:
    """Late rows labelled 'Late Submission' and missing rows labelled 'No Submission'.

    The two parts never share a (person, exercise), and each is already
    distinct, so a plain union is the de-duplicated union.
    """
    cols = ["exercise_num", "group_id", "member_id", "name", "mail", "feedback_submission_time", "due_date"]
    late_part = late.select(*cols, F.lit("Late Submission").alias("submission_status"))
    missing_part = missing.select(
        "exercise_num",
        "group_id",
        "member_id",
        "name",
        "mail",
        F.lit(None).cast("timestamp_ntz").alias("feedback_submission_time"),
        "due_date",
        F.lit("No Submission").alias("submission_status"),
    )
    return late_part.unionByName(missing_part)


def submission_status_from_tables(feedback: DataFrame, exercises: DataFrame, persons: DataFrame) -> DataFrame:
    late = late_feedback_submissions(feedback, exercises, persons)
    missing = non_submitting_students(persons, exercises, feedback)
    return student_submission_status(late, missing)


def students_without_feedback(persons: DataFrame, feedback: DataFrame, exercise_num: int) -> DataFrame:
    """Name and mail of every person with no rating for one exercise (the calendar is not consulted)."""
    rated = (
        feedback.filter(F.col("exercise_num") == F.lit(exercise_num))
        .select("group_id", F.col("reviewer_id").alias("member_id"))
        .distinct()
    )
    return _people(persons).join(rated, ["group_id", "member_id"], "left_anti").select("name", "mail")


def feedback_later_than(
    persons: DataFrame, feedback: DataFrame, cutoff, exercise_num: int, scope: str = "group"
) -> DataFrame:
    """Distinct (name, mail, created_at) tied to ratings of one exercise after a cutoff.

    ``scope='group'`` pairs each rating with every person of the rater's group
    (the behaviour of the command this mirrors); ``scope='reviewer'`` pairs it
    with the rater only.
    """
    moment, inclusive = parse_cutoff(cutoff)
    if scope not in ("group", "reviewer"):
        raise ValueError("scope must be 'group' or 'reviewer'")
    # The cutoff travels as text, so neither the session's nor the Python
    # process's time zone can move it.
    ts = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    cond = (F.col("created_at") >= ts) if inclusive else (F.col("created_at") > ts)
    rows = feedback.filter((F.col("exercise_num") == F.lit(exercise_num)) & cond)
    people = _people(persons)
    if scope == "group":
        times = rows.select("group_id", "created_at").distinct()
        joined = times.join(people, "group_id")
    else:
        times = rows.select("group_id", F.col("reviewer_id").alias("member_id"), "created_at").distinct()
        joined = times.join(people, ["group_id", "member_id"])
    return joined.select("name", "mail", "created_at").distinct()


def feedback_score_below(persons: DataFrame, feedback: DataFrame, score: float, exercise_num: int) -> DataFrame:
    """Ratings of one exercise strictly below a threshold, with both people's names and mails."""
    rows = (
        feedback.filter((F.col("exercise_num") == F.lit(exercise_num)) & (F.col("score") < F.lit(float(score))))
        .distinct()
    )
    people = _people(persons)
    reviewer = people.select(
        "group_id",
        F.col("member_id").alias("reviewer_id"),
        F.col("name").alias("reviewer_name"),
        F.col("mail").alias("reviewer_mail"),
    )
    reviewee = people.select(
        "group_id",
        F.col("member_id").alias("reviewee_id"),
        F.col("name").alias("reviewee_name"),
        F.col("mail").alias("reviewee_mail"),
    )
    joined = rows.join(reviewer, ["group_id", "reviewer_id"]).join(reviewee, ["group_id", "reviewee_id"])
    return joined.select("reviewer_name", "reviewer_mail", "reviewee_name", "reviewee_mail", "score")


def feedback_score_distribution(persons: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per exercise and rated person: number, mean and spread of their ratings, and their teammates' mean.

    A rating counts once, and only if both its people are known.  ``teammates_mean_score`` is NULL if nobody
    else in the group was rated.  A group's rated members are at most its slots, so the window is small.
    """
    people = _people(persons)
    known = people.select("group_id", F.col("member_id").alias("reviewer_id"))
    rows = feedback.distinct().join(known, ["group_id", "reviewer_id"], "left_semi")
    per_member = rows.groupBy("exercise_num", "group_id", F.col("reviewee_id").alias("member_id")).agg(
        F.count("score").alias("n_ratings"),
        F.sum("score").alias("_sum"),
        F.avg("score").alias("mean_score"),
        F.stddev_pop("score").alias("stddev_score"),
    )
    rated = per_member.join(people, ["group_id", "member_id"])
    team = Window.partitionBy("exercise_num", "group_id")
    others = F.sum("n_ratings").over(team) - F.col("n_ratings")
    mean = F.when(others > 0, (F.sum("_sum").over(team) - F.col("_sum")) / others)
    return rated.withColumn("teammates_mean_score", mean).select(
        "exercise_num", "group_id", "member_id", "name", "mail", "n_ratings", "mean_score", "stddev_score", "teammates_mean_score"
    )
