"""Loaders: reshape the four kinds of sheet into the eight keyed course tables.

Every loader is a set of column expressions over the grid shape
``(source_id, source_seq, title, row_num, cells)``; sheets of different
widths load in one job because widths are columns, not driver-side loops.
Each loader has a validity rule; rows failing it yield nothing here and are
reported by :mod:`gradeflow.operators.quarantine` with the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.functions import (
    cell,
    digits_to_long,
    is_digits,
    is_number_text,
    number_to_double,
    parse_day_month_year,
    parse_form_time,
    trailing_number,
)
from gradeflow.operators.layout import GROUP_BLOCK_START, INFER_GRADING_LAYOUT_SQL, MEMBER_BLOCK_START, infer_grading_layout
from gradeflow.operators.merge import LOAD_ORDER, first_in_load_order, latest_first, latest_in_time

# Roster layout: slot letter, name cell, mail cell.
ROSTER_SLOTS = (("A", 1, 5), ("B", 2, 6), ("C", 3, 7), ("D", 4, 8))
ROSTER_FIRST_DATA_ROW = 4
CALENDAR_FIRST_DATA_ROW = 2
# The peer-feedback form: rating cells 3-6 rate slots A-D.
FORM_RATING_SLOTS = (("A", 3), ("B", 4), ("C", 5), ("D", 6))
FORM_WIDTH = 7
FORM_HEADER = "Timestamp"
# The form's answer for a slot with nobody in it.
NO_TEAMMATE = "Teammate does not exist"
# A form id: group digits followed by exactly one slot character.
FORM_ID = r"(?s)^[0-9]+.\z"

_ORDER = list(LOAD_ORDER)


def _rating_number(text: Column) -> Column:
    """The text before the first blank of a rating, which must be a plain number."""
    return F.substring_index(text, " ", 1)


# ----------------------------------------------------------------- calendar

def _calendar_checks():
    cells = F.col("cells")
    release = parse_day_month_year(cell(cells, 1))
    due = parse_day_month_year(cell(cells, 2))
    reason = (
        F.when(F.size(cells) != 3, F.lit("row does not have exactly three cells"))
        .when(~is_digits(cell(cells, 0)), F.lit("cell 0: exercise number is not digits"))
        .when(digits_to_long(cell(cells, 0)).isNull(), F.lit("cell 0: exercise number out of range"))
        .when(release.isNull(), F.lit("cell 1: release date is not a real day.month.year date"))
        .when(due.isNull(), F.lit("cell 2: due date is not a real day.month.year date"))
    )
    return release, due, reason


def calendar_data_rows(calendar_rows: DataFrame) -> DataFrame:
    return calendar_rows.filter(F.col("row_num") >= CALENDAR_FIRST_DATA_ROW)


def calendar_rejects(calendar_rows: DataFrame) -> DataFrame:
    _, _, reason = _calendar_checks()
    return calendar_data_rows(calendar_rows).withColumn("reason", reason).filter(F.col("reason").isNotNull())


def load_exercises(calendar_rows: DataFrame) -> DataFrame:
    """One release date and deadline (23:59:59 of the due day) per exercise; first valid row wins."""
    release, due, reason = _calendar_checks()
    candidates = calendar_data_rows(calendar_rows).filter(reason.isNull()).select(
        *_ORDER,
        digits_to_long(cell("cells", 0)).alias("exercise_num"),
        release.alias("release_date"),
        (due.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59))).alias("due_date"),
    )
    return first_in_load_order(candidates, ["exercise_num"], ["release_date", "due_date"])


# ------------------------------------------------------------------- roster

def _roster_reason() -> Column:
    c0 = cell("cells", 0)
    return (
        F.when(~is_digits(c0), F.lit("cell 0: group number is not digits"))
        .when(digits_to_long(c0).isNull(), F.lit("cell 0: group number out of range"))
    )


def roster_rejects(roster_rows: DataFrame) -> DataFrame:
    rows = roster_rows.filter(F.col("row_num") >= ROSTER_FIRST_DATA_ROW)
    return rows.withColumn("reason", _roster_reason()).filter(F.col("reason").isNotNull())


def _valid_roster_rows(roster_rows: DataFrame) -> DataFrame:
    rows = roster_rows.filter(F.col("row_num") >= ROSTER_FIRST_DATA_ROW).filter(_roster_reason().isNull())
    return rows.withColumn("group_id", digits_to_long(cell("cells", 0)))


def load_groups(roster_rows: DataFrame) -> DataFrame:
    """Every group number of the roster, including groups with no members yet."""
    return _valid_roster_rows(roster_rows).select("group_id").distinct()


def load_persons(roster_rows: DataFrame) -> DataFrame:
    """One person per (group, slot); a later row may fill a vacant slot but never replace one.

    A slot is taken when both its name and mail cells are non-empty; values
    are kept exactly as written and slot letters never shift.
    """
    slots = F.array(
        *[
            F.struct(F.lit(letter).alias("member_id"), cell("cells", n).alias("name"), cell("cells", m).alias("mail"))
            for letter, n, m in ROSTER_SLOTS
        ]
    )
    candidates = (
        _valid_roster_rows(roster_rows)
        .select(*_ORDER, "group_id", F.inline(slots))
        .filter((F.col("name") != "") & (F.col("mail") != ""))
    )
    first = first_in_load_order(candidates, ["group_id", "member_id"], ["name", "mail"])
    return first.select("member_id", "group_id", "name", "mail")


# --------------------------------------------------------------------- form

def form_response_rows(form_rows: DataFrame) -> DataFrame:
    """Response rows: the first cell is neither empty nor the header word."""
    c0 = cell("cells", 0)
    return form_rows.filter((c0 != "") & (c0 != FORM_HEADER))


def _parsed_form_fields(exercise_num: Column) -> Column:
    """Every field a response row needs, as one struct."""
    cells = F.col("cells")
    id_text = cell(cells, 1)
    slots = [
        F.struct(
            F.lit(letter).alias("reviewee_id"),
            (cell(cells, i) == NO_TEAMMATE).alias("_none"),
            number_to_double(_rating_number(cell(cells, i))).alias("score"),
        )
        for letter, i in FORM_RATING_SLOTS
    ]
    return F.struct(
        F.size(cells).alias("_width"),
        exercise_num.alias("exercise_num"),
        parse_form_time(cell(cells, 0)).alias("created_at"),
        F.coalesce(id_text.rlike(FORM_ID), F.lit(False)).alias("_id_ok"),
        digits_to_long(F.substring(id_text, 1, F.length(id_text) - 1)).alias("group_id"),
        F.substring(id_text, -1, 1).alias("reviewer_id"),
        F.array(*slots).alias("slots"),
    )


def _form_reason() -> Column:
    """The first rule a parsed response row breaks, or NULL for a valid row."""
    reason = (
        F.when(F.col("_width") != FORM_WIDTH, F.lit("row does not have exactly seven cells"))
        .when(F.col("exercise_num").isNull(), F.lit("title: no trailing exercise number"))
        .when(F.col("created_at").isNull(), F.lit("cell 0: not a real d/M/yyyy H:m:s time"))
        .when(~F.col("_id_ok"), F.lit("cell 1: id is not group digits plus one slot"))
        .when(F.col("group_id").isNull(), F.lit("cell 1: group number out of range"))
    )
    slots = [(letter, i, F.get("slots", F.lit(n))) for n, (letter, i) in enumerate(FORM_RATING_SLOTS)]
    for letter, i, slot in slots:
        bad = ~slot["_none"] & slot["score"].isNull()
        reason = reason.when(bad, F.lit(f"cell {i}: rating of {letter} is neither a number nor '{NO_TEAMMATE}'"))
    for letter, i, slot in slots:
        infinite = ~slot["_none"] & (F.abs(slot["score"]) == float("inf"))
        reason = reason.when(infinite, F.lit(f"cell {i}: rating of {letter} is not finite"))
    return reason


def parse_form_responses(form_rows: DataFrame) -> DataFrame:
    """One row per response row with its parsed fields and ``reason`` (NULL when valid).

    The fields are parsed in a plain selection, which Spark compiles, and then
    pass through a one-element generator.  Filters on generated columns stay
    above the generator, so the validity filters that follow read the parsed
    columns; they would otherwise move below and parse every cell again.

    The result holds what ratings and rejected rows need: both can be taken
    from one stored copy of it.  ``cells`` is NULL for valid rows.
    """
    given = "exercise_num" in form_rows.columns
    exercise_num = F.col("exercise_num") if given else trailing_number(F.col("title"))
    kept = ["source_id", "source_seq", "row_num"]
    parsed = form_response_rows(form_rows).select(*kept, "cells", _parsed_form_fields(exercise_num).alias("_row"))
    rows = parsed.select(*kept, "cells", F.explode(F.array("_row")).alias("_row")).select(*kept, "cells", "_row.*")
    judged = rows.withColumn("reason", _form_reason())
    cells = F.when(F.col("reason").isNotNull(), F.col("cells")).alias("cells")
    return judged.select(*kept, cells, "exercise_num", "group_id", "reviewer_id", "created_at", "slots", "reason")


def form_rejects(responses: DataFrame) -> DataFrame:
    """The invalid rows among parsed responses."""
    return responses.filter(F.col("reason").isNotNull()).select("source_id", "row_num", "cells", "reason")


def load_ratings(form_rows: DataFrame) -> DataFrame:
    """Unpivot form responses into one rating per rater, ratee and response row.

    The exercise is the trailing number of the sheet title, or the column
    ``exercise_num`` where the rows have one; the id cell is the group number
    followed by the rater's slot (case kept).  The exact text
    ``Teammate does not exist`` rates nobody.  Self-ratings and repeated rows
    stay; merging is a separate step.
    """
    return ratings_of(parse_form_responses(form_rows))


def ratings_of(responses: DataFrame) -> DataFrame:
    """The ratings of parsed responses; see :func:`load_ratings`."""
    exploded = responses.filter(F.col("reason").isNull()).select(
        "source_id", "source_seq", "row_num", "exercise_num", "group_id", "reviewer_id", "created_at", F.inline("slots")
    ).filter(~F.col("_none"))
    return exploded.select(
        "source_id",
        "source_seq",
        "row_num",
        "exercise_num",
        "group_id",
        "reviewer_id",
        "reviewee_id",
        "score",
        "created_at",
    )


def reviewers_of(responses: DataFrame) -> DataFrame:
    """Exercise, group and rater of every parsed response that gives at least one rating."""
    rates = F.exists("slots", lambda slot: ~slot["_none"])
    return responses.filter(F.col("reason").isNull() & rates).select("exercise_num", "group_id", "reviewer_id")


FEEDBACK_KEY = ["exercise_num", "group_id", "reviewer_id", "reviewee_id"]


def merge_latest_ratings(ratings: DataFrame) -> DataFrame:
    """The newest rating per (exercise, group, rater, ratee); ties keep the first in load order.

    Takes ratings, or the parsed responses that give them.  Responses are merged per rater, slot by slot, and
    unpivoted only then, so a quarter of the rows is sorted and shuffled.
    """
    if "slots" not in ratings.columns:
        merged = latest_in_time(ratings, FEEDBACK_KEY, "created_at", ["score", "created_at"])
        return merged.select(*FEEDBACK_KEY, "score", "created_at")
    slots = [F.get("slots", F.lit(n)) for n in range(len(FORM_RATING_SLOTS))]
    newest = [F.max(F.when(~slot["_none"], latest_first("created_at", slot["score"].alias("score")))).alias(f"_{n}") for n, slot in enumerate(slots)]
    merged = ratings.filter(F.col("reason").isNull()).groupBy("group_id", "exercise_num", "reviewer_id").agg(*newest)
    per_ratee = F.array(*[
        F.struct(F.lit(letter).alias("reviewee_id"), F.col(f"_{n}.score").alias("score"), F.col(f"_{n}._t").alias("created_at"))
        for n, (letter, _) in enumerate(FORM_RATING_SLOTS)
    ])
    return merged.select("exercise_num", "group_id", "reviewer_id", F.inline(per_ratee)).filter(F.col("created_at").isNotNull()).select(
        *FEEDBACK_KEY, "score", "created_at"
    )


def merge_with_stored(responses: DataFrame, feedback: DataFrame) -> DataFrame:
    """The newest rating per (exercise, group, rater, ratee) over stored ratings and parsed responses.

    On equal times a stored rating stays.  Both are merged per rater, with one column per ratee, so a response is
    one row to sort and shuffle however many people it rates.
    """
    letters = [letter for letter, _ in FORM_RATING_SLOTS]
    rater = ["group_id", "exercise_num", "reviewer_id"]
    slots = [F.get("slots", F.lit(n)) for n in range(len(letters))]
    new = responses.filter(F.col("reason").isNull()).withColumn("_stored", F.lit(0)).select(*rater, *[
        F.when(~slot["_none"], latest_first("created_at", slot["score"].alias("score"), priority="_stored")).alias(letter)
        for letter, slot in zip(letters, slots)
    ])
    ratee = F.col("reviewee_id")
    # a stored rating may be of someone whom the form has no slot for
    other = ~F.coalesce(ratee.isin(letters), F.lit(False))
    position = F.lit(None).cast("bigint")
    latest = latest_first("created_at", F.col("score"), priority="_stored")
    stored = feedback.withColumns({"_stored": F.lit(1), "source_seq": position, "row_num": position}).select(
        *rater, F.when(other, ratee).alias("_ratee"), *[F.when(ratee == letter, latest).alias(letter) for letter in letters], F.when(other, latest).alias("_other")
    )
    rows = stored.unionByName(new, allowMissingColumns=True)
    merged = rows.groupBy(*rater, "_ratee").agg(*[F.max(c).alias(c) for c in (*letters, "_other")])
    per_ratee = [(F.lit(letter), letter) for letter in letters] + [(F.col("_ratee"), "_other")]
    ratings = merged.select(*rater, F.inline(F.array(*[F.struct(who.alias("reviewee_id"), F.col(c).alias("_latest")) for who, c in per_ratee])))
    return ratings.filter(F.col("_latest").isNotNull()).select(
        *FEEDBACK_KEY, F.col("_latest.score").alias("score"), F.col("_latest._t").alias("created_at")
    )


def rating_history(ratings: DataFrame) -> DataFrame:
    """Every version of each rating, in force from ``valid_from`` until ``valid_to`` (NULL for the newest).

    Ratings of one moment are one version, the first in load order.  They are merged before the shuffle, so only
    real versions of a rating meet in one task.
    """
    versions = first_in_load_order(ratings, [*FEEDBACK_KEY, "created_at"], ["score"])
    following = F.lead("created_at").over(Window.partitionBy(*FEEDBACK_KEY).orderBy("created_at"))
    return versions.select(*FEEDBACK_KEY, "score", F.col("created_at").alias("valid_from"), following.alias("valid_to"))


# ------------------------------------------------------------------ grading

def _with_layout(grading_rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Rows of tabs with a known exercise, each with the layout of its tab; rows that have it already stay as they are."""
    if "n_group_rows" in grading_rows.columns:
        return grading_rows
    layout = infer_grading_layout(grading_rows) if layout is None else layout
    return grading_rows.join(layout.filter(F.col("exercise_num").isNotNull()), "source_id")


def place_grading_rows(grading_rows: DataFrame, layout: DataFrame) -> DataFrame:
    """The rows in the blocks of grading tabs with the layout of their tab, which every grading loader takes as they are."""
    r = F.col("row_num")
    in_groups = (r >= GROUP_BLOCK_START) & (r < GROUP_BLOCK_START + F.col("n_group_rows"))
    in_members = (r >= MEMBER_BLOCK_START) & (r < MEMBER_BLOCK_START + F.col("n_member_rows"))
    return _with_layout(grading_rows, layout).filter(in_groups | in_members)


def _group_block(grading_rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    rows = _with_layout(grading_rows, layout)
    r = F.col("row_num")
    return rows.filter((r >= GROUP_BLOCK_START) & (r < GROUP_BLOCK_START + F.col("n_group_rows")))


def _member_block(grading_rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    rows = _with_layout(grading_rows, layout)
    r = F.col("row_num")
    return rows.filter((r >= MEMBER_BLOCK_START) & (r < MEMBER_BLOCK_START + F.col("n_member_rows")))


def _numbers_or_blank(start: int, count: Column) -> Column:
    """True when cells ``start`` .. ``start + count - 1`` are each '' or a number text (missing cells read '')."""
    part = F.slice(F.col("cells"), start + 1, F.greatest(count, F.lit(0)))
    return F.forall(part, lambda x: (x == "") | is_number_text(x))


def _group_row_reason() -> Column:
    t = F.col("n_tasks")
    return (
        F.when(~_numbers_or_blank(1, t + 1), F.lit("points or malus cell is neither blank nor a number"))
        .when(digits_to_long(cell("cells", 0)).isNull(), F.lit("cell 0: group number out of range"))
    )


def _member_row_reason() -> Column:
    m = F.col("n_members")
    return (
        F.when(~_numbers_or_blank(1, m), F.lit("personal malus cell is neither blank nor a number"))
        .when(digits_to_long(cell("cells", 0)).isNull(), F.lit("cell 0: group number out of range"))
    )


def grading_rejects(grading_rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Invalid group rows and member rows of tabs with a known exercise, each once with its first reason."""
    r = F.col("row_num")
    in_group = (r >= GROUP_BLOCK_START) & (r < GROUP_BLOCK_START + F.col("n_group_rows"))
    in_member = (r >= MEMBER_BLOCK_START) & (r < MEMBER_BLOCK_START + F.col("n_member_rows"))
    reason = F.coalesce(F.when(in_group, _group_row_reason()), F.when(in_member, _member_row_reason()))
    rows = _with_layout(grading_rows, layout).withColumn("reason", reason)
    return rows.select("source_id", "row_num", "cells", "reason").filter(F.col("reason").isNotNull())


def _valid_group_rows(grading_rows: DataFrame, layout: DataFrame | None) -> DataFrame:
    rows = _group_block(grading_rows, layout).filter(_group_row_reason().isNull())
    return rows.withColumn("group_id", digits_to_long(cell("cells", 0)))


def load_tasks(grading_rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Task ids 1..T of every graded exercise; tabs of one exercise with different T give the union."""
    layout = infer_grading_layout(grading_rows) if layout is None else layout
    tabs = layout.filter(F.col("exercise_num").isNotNull() & (F.col("n_tasks") > 0))
    tasks = tabs.select(F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_tasks"))).alias("task_id"), "exercise_num")
    return tasks.distinct()


def load_task_results(grading_rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """One points row per (exercise, task, group); the first row in load order wins.

    A blank points cell gives a row with NULL points; the note is kept exactly
    as written.
    """
    return task_results_with_tab(grading_rows, layout).drop("tab")


def task_results_with_tab(grading_rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`load_task_results` with the source_id of the tab each was taken from, as ``tab``."""
    t = F.col("n_tasks")
    rows = _valid_group_rows(grading_rows, layout).filter(t > 0)
    task = F.explode(F.sequence(F.lit(1).cast("bigint"), t)).alias("task_id")
    per_task = rows.select(*_ORDER, "exercise_num", "group_id", "cells", "n_tasks", task)
    points_text = cell("cells", F.col("task_id").cast("int"))
    candidates = per_task.select(
        *_ORDER,
        "exercise_num",
        "task_id",
        "group_id",
        number_to_double(points_text).alias("points_awarded"),
        cell("cells", (t + 2 + F.col("task_id")).cast("int")).alias("notes"),
        F.col("source_id").alias("tab"),
    )
    first = first_in_load_order(candidates, ["exercise_num", "task_id", "group_id"], ["points_awarded", "notes", "tab"])
    return first.select("exercise_num", "task_id", "group_id", "points_awarded", "notes", "tab")


def load_group_malus(grading_rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """One group penalty per (exercise, group); blank and zero penalties are skipped with their notes."""
    t = F.col("n_tasks").cast("int")
    malus_text = cell("cells", t + 1)
    candidates = (
        _valid_group_rows(grading_rows, layout)
        .filter((malus_text != "") & (number_to_double(malus_text) != 0.0))
        .select(
            *_ORDER,
            "exercise_num",
            "group_id",
            number_to_double(malus_text).alias("points_deducted"),
            cell("cells", 2 * t + 3).alias("notes"),
        )
    )
    first = first_in_load_order(candidates, ["exercise_num", "group_id"], ["points_deducted", "notes"])
    return first.select("exercise_num", "group_id", "points_deducted", "notes")


def load_person_malus(grading_rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Personal penalties per (exercise, group, slot) from the member block; zeros are kept."""
    m = F.col("n_members")
    rows = (
        _member_block(grading_rows, layout)
        .filter(_member_row_reason().isNull())
        .withColumn("group_id", digits_to_long(cell("cells", 0)))
        .filter(m > 0)
    )
    slot = F.explode(F.sequence(F.lit(0).cast("bigint"), m - 1)).alias("_j")
    per_slot = rows.select(*_ORDER, "exercise_num", "group_id", "cells", "n_members", slot)
    j = F.col("_j").cast("int")
    value = cell("cells", j + 1)
    candidates = per_slot.filter(value != "").select(
        *_ORDER,
        "exercise_num",
        "group_id",
        F.char(F.lit(65) + F.col("_j")).alias("member_id"),
        number_to_double(value).alias("points_deducted"),
        cell("cells", (m + 1).cast("int") + j).alias("notes"),
    )
    first = first_in_load_order(candidates, ["exercise_num", "group_id", "member_id"], ["points_deducted", "notes"])
    return first.select("exercise_num", "group_id", "member_id", "points_deducted", "notes")


# Reference SQL (DuckDB, lists indexed from 1) for the roster and calendar
# loaders: first writes are picked with ROW_NUMBER over the load order rather
# than the min-over-struct aggregates above.
_DIGITS_CELL = "regexp_full_match(COALESCE({c}, ''), '[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL"

LOAD_GROUPS_SQL = f"""
SELECT DISTINCT CAST(cells[1] AS BIGINT) AS group_id
FROM roster_rows
WHERE row_num >= 4 AND {_DIGITS_CELL.format(c="cells[1]")}
"""

LOAD_PERSONS_SQL = f"""
WITH valid AS (
    SELECT source_seq, row_num, source_id, CAST(cells[1] AS BIGINT) AS group_id, cells
    FROM roster_rows
    WHERE row_num >= 4 AND {_DIGITS_CELL.format(c="cells[1]")}
),
slots AS (
    SELECT v.source_seq, v.row_num, v.source_id, v.group_id, s.member_id,
           COALESCE(v.cells[s.name_cell + 1], '') AS name, COALESCE(v.cells[s.mail_cell + 1], '') AS mail
    FROM valid v, (VALUES ('A', 1, 5), ('B', 2, 6), ('C', 3, 7), ('D', 4, 8)) AS s(member_id, name_cell, mail_cell)
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY group_id, member_id ORDER BY source_seq, row_num, source_id) AS rn
    FROM slots
    WHERE name <> '' AND mail <> ''
)
SELECT member_id, group_id, name, mail FROM ranked WHERE rn = 1
"""

_DAY_MONTH_YEAR_CELL = "regexp_full_match(COALESCE({c}, ''), '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}')"

LOAD_EXERCISES_SQL = f"""
WITH valid AS (
    SELECT source_seq, row_num, source_id,
           CAST(cells[1] AS BIGINT) AS exercise_num,
           CAST(try_strptime(cells[2], '%d.%m.%Y') AS DATE) AS release_date,
           CAST(try_strptime(cells[3], '%d.%m.%Y') AS DATE) AS due_day
    FROM calendar_rows
    WHERE row_num >= 2 AND len(cells) = 3
      AND {_DIGITS_CELL.format(c="cells[1]")}
      AND {_DAY_MONTH_YEAR_CELL.format(c="cells[2]")}
      AND {_DAY_MONTH_YEAR_CELL.format(c="cells[3]")}
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY exercise_num ORDER BY source_seq, row_num, source_id) AS rn
    FROM valid
    WHERE release_date IS NOT NULL AND due_day IS NOT NULL
)
SELECT exercise_num, release_date, CAST(due_day AS TIMESTAMP) + INTERVAL 86399 SECOND AS due_date
FROM ranked WHERE rn = 1
"""


# Reference SQL (DuckDB) for the grading loaders, built on the layout SQL.  A
# cell list is checked with list_bool_and over its positions, and each
# (points, note) pair is reached by unnesting a range of task numbers.
_NUMBER_OR_BLANK = "(COALESCE(cells[i], '') = '' OR regexp_full_match(cells[i], '[+-]?[0-9]+([.][0-9]+)?'))"
_GRADING_ROWS = f"""
layout AS ({INFER_GRADING_LAYOUT_SQL}),
rows AS (
    SELECT g.source_id, g.source_seq, g.row_num, g.cells, l.exercise_num, l.n_tasks AS t, l.n_members AS m,
           g.row_num BETWEEN 4 AND 3 + l.n_group_rows AS in_groups,
           g.row_num BETWEEN 28 AND 27 + l.n_member_rows AS in_members
    FROM grading_rows g JOIN layout l ON g.source_id = l.source_id
    WHERE l.exercise_num IS NOT NULL
),
group_rows AS (
    SELECT *, CAST(cells[1] AS BIGINT) AS group_id FROM rows
    WHERE in_groups AND TRY_CAST(cells[1] AS BIGINT) IS NOT NULL
      AND COALESCE(list_bool_and(list_transform(range(2, CAST(t AS INTEGER) + 3), lambda i: {_NUMBER_OR_BLANK})), true)
),
member_rows AS (
    SELECT *, CAST(cells[1] AS BIGINT) AS group_id FROM rows
    WHERE in_members AND TRY_CAST(cells[1] AS BIGINT) IS NOT NULL
      AND COALESCE(list_bool_and(list_transform(range(2, CAST(m AS INTEGER) + 2), lambda i: {_NUMBER_OR_BLANK})), true)
)"""

LOAD_TASKS_SQL = f"""
WITH layout AS ({INFER_GRADING_LAYOUT_SQL})
SELECT DISTINCT CAST(unnest(range(1, n_tasks + 1)) AS BIGINT) AS task_id, exercise_num
FROM layout WHERE exercise_num IS NOT NULL AND n_tasks > 0
"""

LOAD_TASK_RESULTS_SQL = f"""
WITH {_GRADING_ROWS},
candidates AS (
    SELECT source_seq, row_num, source_id, exercise_num, group_id, task_id,
           TRY_CAST(NULLIF(COALESCE(cells[task_id + 1], ''), '') AS DOUBLE) AS points_awarded,
           COALESCE(cells[t + 2 + task_id + 1], '') AS notes
    FROM (SELECT *, CAST(unnest(range(1, t + 1)) AS BIGINT) AS task_id FROM group_rows)
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY exercise_num, task_id, group_id ORDER BY source_seq, row_num, source_id) AS rn
    FROM candidates
)
SELECT exercise_num, task_id, group_id, points_awarded, notes FROM ranked WHERE rn = 1
"""

LOAD_GROUP_MALUS_SQL = f"""
WITH {_GRADING_ROWS},
candidates AS (
    SELECT source_seq, row_num, source_id, exercise_num, group_id,
           CAST(cells[t + 2] AS DOUBLE) AS points_deducted, COALESCE(cells[2 * t + 4], '') AS notes
    FROM group_rows
    WHERE COALESCE(cells[t + 2], '') <> '' AND CAST(cells[t + 2] AS DOUBLE) <> 0
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY exercise_num, group_id ORDER BY source_seq, row_num, source_id) AS rn
    FROM candidates
)
SELECT exercise_num, group_id, points_deducted, notes FROM ranked WHERE rn = 1
"""

LOAD_PERSON_MALUS_SQL = f"""
WITH {_GRADING_ROWS},
slots AS (SELECT *, unnest(range(0, m)) AS j FROM member_rows),
candidates AS (
    SELECT source_seq, row_num, source_id, exercise_num, group_id, chr(CAST(65 + j AS INTEGER)) AS member_id,
           CAST(cells[j + 2] AS DOUBLE) AS points_deducted, COALESCE(cells[m + j + 2], '') AS notes
    FROM slots
    WHERE COALESCE(cells[j + 2], '') <> ''
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY exercise_num, group_id, member_id ORDER BY source_seq, row_num, source_id) AS rn
    FROM candidates
)
SELECT exercise_num, group_id, member_id, points_deducted, notes FROM ranked WHERE rn = 1
"""


# Reference SQL (DuckDB) for the form loader and the newest-rating merge.
LOAD_RATINGS_SQL = r"""
WITH responses AS (
    SELECT source_id, source_seq, row_num, title, cells FROM form_rows
    WHERE COALESCE(cells[1], '') NOT IN ('', 'Timestamp')
),
parsed AS (
    SELECT *,
           TRY_CAST(NULLIF(regexp_extract(title, '([0-9]+)$', 1), '') AS BIGINT) AS exercise_num,
           CASE WHEN regexp_full_match(cells[1], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN CAST(try_strptime(cells[1], '%d/%m/%Y %H:%M:%S') AS TIMESTAMP) END AS created_at,
           regexp_full_match(COALESCE(cells[2], ''), '[0-9]+.', 's') AS id_ok,
           TRY_CAST(substr(cells[2], 1, length(cells[2]) - 1) AS BIGINT) AS group_id,
           substr(cells[2], length(cells[2]), 1) AS reviewer_id
    FROM responses
),
valid AS (
    SELECT * FROM parsed
    WHERE len(cells) = 7 AND exercise_num IS NOT NULL AND created_at IS NOT NULL AND id_ok AND group_id IS NOT NULL
      AND list_bool_and(list_transform(range(4, 8), lambda i:
              cells[i] = 'Teammate does not exist'
              OR regexp_full_match(split_part(cells[i], ' ', 1), '[+-]?[0-9]+([.][0-9]+)?')))
)
SELECT v.source_id, v.source_seq, v.row_num, v.exercise_num, v.group_id, v.reviewer_id, s.reviewee_id,
       CAST(split_part(v.cells[s.i], ' ', 1) AS DOUBLE) AS score, v.created_at
FROM valid v, (VALUES ('A', 4), ('B', 5), ('C', 6), ('D', 7)) AS s(reviewee_id, i)
WHERE v.cells[s.i] <> 'Teammate does not exist'
"""

RATING_HISTORY_SQL = f"""
SELECT exercise_num, group_id, reviewer_id, reviewee_id, score, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY exercise_num, group_id, reviewer_id, reviewee_id ORDER BY created_at) AS valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY exercise_num, group_id, reviewer_id, reviewee_id, created_at
                                   ORDER BY source_seq, row_num, source_id) AS nth FROM ({LOAD_RATINGS_SQL}) AS r) AS n
WHERE nth = 1
"""

MERGE_LATEST_RATINGS_SQL = f"""
WITH ratings AS ({LOAD_RATINGS_SQL}),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY exercise_num, group_id, reviewer_id, reviewee_id
        ORDER BY created_at DESC, source_seq, row_num, source_id) AS rn
    FROM ratings
)
SELECT exercise_num, group_id, reviewer_id, reviewee_id, score, created_at FROM ranked WHERE rn = 1
"""
