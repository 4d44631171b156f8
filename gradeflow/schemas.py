"""Schemas of the grids and of the eight course tables."""

from pyspark.sql import types as T

GRID = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("source_seq", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

COURSE_GROUPS = T.StructType([T.StructField("group_id", T.LongType())])

PERSONS = T.StructType(
    [
        T.StructField("member_id", T.StringType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("mail", T.StringType()),
    ]
)

EXERCISES = T.StructType(
    [
        T.StructField("exercise_num", T.LongType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("due_date", T.TimestampNTZType()),
    ]
)

TASKS = T.StructType([T.StructField("task_id", T.LongType()), T.StructField("exercise_num", T.LongType())])

FEEDBACK = T.StructType(
    [
        T.StructField("exercise_num", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("reviewee_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TASK_RESULTS = T.StructType(
    [
        T.StructField("exercise_num", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("points_awarded", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

GROUP_MALUS = T.StructType(
    [
        T.StructField("exercise_num", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("points_deducted", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

PERSON_MALUS = T.StructType(
    [
        T.StructField("exercise_num", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("points_deducted", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("grid", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("reason", T.StringType()),
    ]
)

# The eight stored tables, their schemas and primary keys.
STORE_SCHEMAS = {
    "course_groups": COURSE_GROUPS,
    "persons": PERSONS,
    "exercises": EXERCISES,
    "tasks": TASKS,
    "feedback": FEEDBACK,
    "task_results": TASK_RESULTS,
    "group_malus": GROUP_MALUS,
    "person_malus": PERSON_MALUS,
}

# Tables that a store may keep besides, derived from the others.  Points of a whole group have no member_id.
DERIVED_SCHEMAS = {
    "point_totals": T.StructType(
        [
            T.StructField("group_id", T.LongType()),
            T.StructField("member_id", T.StringType()),
            T.StructField("points", T.DoubleType()),
        ]
    ),
}

STORE_KEYS = {
    "course_groups": ["group_id"],
    "persons": ["group_id", "member_id"],
    "exercises": ["exercise_num"],
    "tasks": ["exercise_num", "task_id"],
    "feedback": ["exercise_num", "group_id", "reviewer_id", "reviewee_id"],
    "task_results": ["exercise_num", "task_id", "group_id"],
    "group_malus": ["exercise_num", "group_id"],
    "person_malus": ["exercise_num", "group_id", "member_id"],
}

# Fact tables are written partitioned by exercise so that per-exercise
# queries prune whole folders.
PARTITIONED_BY_EXERCISE = ("tasks", "feedback", "task_results", "group_malus", "person_malus")

GRID_TABLES = ("calendar_rows", "roster_rows", "form_rows", "grading_rows")
