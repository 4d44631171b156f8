import datetime as dt

import sheets
from conftest import grid

from gradeflow.operators import ingest
from gradeflow.operators.layout import infer_grading_layout


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_load_exercises_first_valid_row_wins(spark):
    out = rows(ingest.load_exercises(sheets.calendar(spark)), "exercise_num", "release_date", "due_date")
    assert out == [
        (2, dt.date(2025, 4, 24), dt.datetime(2025, 5, 1, 23, 59, 59)),
        (3, dt.date(2025, 5, 8), dt.datetime(2025, 5, 15, 23, 59, 59)),
    ]


def test_load_groups_keeps_empty_groups(spark):
    assert rows(ingest.load_groups(sheets.roster(spark)), "group_id") == [(1,), (2,), (10,), (11,)]


def test_load_persons_fills_vacant_slots_but_never_replaces(spark):
    out = rows(ingest.load_persons(sheets.roster(spark)), "group_id", "member_id", "name")
    assert out == [(1, "A", "Ada"), (1, "B", "Ben"), (1, "C", "Cy"), (2, "A", "Dee"), (2, "C", "Fay"), (10, "A", "Gus")]


def test_load_ratings_unpivots_and_skips_sentinels(spark):
    ratings = ingest.load_ratings(sheets.form(spark))
    assert ratings.count() == 13
    assert rows(ratings.filter("row_num = 8"), "group_id", "reviewer_id", "reviewee_id", "score") == [
        (10, "A", "A", 2.5), (10, "A", "B", 1.0)
    ]


def test_merge_latest_ratings_strictly_newer_replaces(spark):
    merged = ingest.merge_latest_ratings(ingest.load_ratings(sheets.form(spark)))
    out = rows(merged, "group_id", "reviewer_id", "reviewee_id", "score", "created_at")
    assert out == [
        (1, "A", "A", 5.0, dt.datetime(2025, 5, 2)),
        (1, "A", "B", 3.0, dt.datetime(2025, 5, 2)),
        (1, "A", "C", 4.0, dt.datetime(2025, 4, 30, 10)),
        (1, "B", "A", 4.0, dt.datetime(2025, 5, 1, 23, 59, 59)),
        (1, "B", "B", 4.0, dt.datetime(2025, 5, 1, 23, 59, 59)),
        (1, "B", "C", 1.0, dt.datetime(2025, 5, 1, 23, 59, 59)),
        (10, "A", "A", 2.5, dt.datetime(2025, 4, 29, 9, 30)),
        (10, "A", "B", 1.0, dt.datetime(2025, 4, 29, 9, 30)),
    ]


def test_lower_case_slot_is_kept_as_written(spark):
    f = grid(spark, "f", 1, "exercise 1", {
        1: ["Timestamp", "Id", "Name", "A", "B", "C", "D"],
        2: ["1/5/2025 9:05:00", "123b", "x", "4 good", sheets.X, sheets.X, sheets.X],
    })
    assert rows(ingest.load_ratings(f), "group_id", "reviewer_id") == [(123, "b")]


def test_infer_grading_layout(spark):
    out = infer_grading_layout(sheets.grading(spark)).collect()[0]
    assert (out.exercise_num, out.n_tasks, out.n_members, out.n_group_rows, out.n_member_rows) == (2, 2, 4, 3, 3)


def test_layout_two_digit_exercise_padded_header_and_no_tasks(spark):
    g = grid(spark, "g", 1, "t", {
        1: ["Exercise 10"],
        3: ["Team", "Malus", "Total", "Malus Notes"],
        4: ["5", "-1", "", "late"],
        27: ["Team", "A", "B", "Notes A", "Notes B", "", "", ""],
        28: ["5", "0", "", "ok", ""],
    }, width=8)
    out = infer_grading_layout(g).collect()[0]
    assert (out.exercise_num, out.n_tasks, out.n_members, out.n_group_rows, out.n_member_rows) == (10, 0, 2, 1, 1)
    assert ingest.load_tasks(g).count() == 0
    assert ingest.load_task_results(g).count() == 0
    assert rows(ingest.load_group_malus(g), "exercise_num", "group_id", "points_deducted", "notes") == [(10, 5, -1.0, "late")]
    assert rows(ingest.load_person_malus(g), "member_id", "points_deducted", "notes") == [("A", 0.0, "ok")]


def test_grading_loaders(spark):
    g = sheets.grading(spark)
    assert rows(ingest.load_tasks(g), "exercise_num", "task_id") == [(2, 1), (2, 2)]
    tr = rows(ingest.load_task_results(g), "group_id", "task_id", "points_awarded", "notes")
    assert tr == [(1, 1, 7.0, "short"), (1, 2, 2.5, ""), (2, 1, 4.0, ""), (2, 2, None, ""), (3, 1, 1.0, ""), (3, 2, 1.0, "")]
    assert rows(ingest.load_group_malus(g), "group_id", "points_deducted", "notes") == [(1, -1.5, "late upload")]
    pm = rows(ingest.load_person_malus(g), "group_id", "member_id", "points_deducted", "notes")
    assert pm == [(1, "B", -0.25, "left early"), (1, "C", 0.0, "warned"), (2, "B", -2.0, "no such member")]


def test_empty_inputs(spark):
    from gradeflow.schemas import GRID
    empty = spark.createDataFrame([], GRID)
    assert ingest.load_exercises(empty).count() == 0
    assert ingest.load_persons(empty).count() == 0
    assert ingest.load_ratings(empty).count() == 0
    assert ingest.load_task_results(empty).count() == 0
    assert infer_grading_layout(empty).count() == 0


def test_cells_are_parsed_in_a_compiled_selection(spark, capsys):
    # A generator that parses is interpreted, and splitting compiles a pattern for every cell.
    ingest.load_ratings(grid(spark, "form", 1, "Exercise 1", {1: ["Timestamp"]})).explain()
    plan = capsys.readouterr().out
    generators = [line for line in plan.splitlines() if "Generate " in line]
    assert "RLIKE" in plan and generators
    assert not any("RLIKE" in line for line in generators)
    assert "split_part" not in plan and "split(" not in plan


def test_responses_merge_like_the_ratings_that_they_give(spark):
    nobody = ["Teammate does not exist"] * 2
    form = grid(spark, "made_up", 1, "Peer feedback, exercise 2", {
        1: ["1/5/2025 10:00:00", "7A", "Ann", "1", "2", *nobody],
        2: ["1/5/2025 10:00:00", "7A", "Ann", "3", "4", *nobody],
        3: ["2/5/2025 10:00:00", "7A", "Ann", "5", "Teammate does not exist", *nobody],
        4: ["3/5/2025 10:00:00", "7A", "Ann", "bad", "5", *nobody],
    })
    merged = ingest.merge_latest_ratings(ingest.parse_form_responses(form))
    assert sorted((r.reviewee_id, r.score, r.created_at.day) for r in merged.collect()) == [("A", 5.0, 2), ("B", 2.0, 1)]
    assert sorted(merged.collect()) == sorted(ingest.merge_latest_ratings(ingest.load_ratings(form)).collect())
