"""Edge cases worked out by hand: gaps in exports, cutoffs, time zones, orphans, repeated rows, long cells."""

import csv
import datetime as dt
import random

import pytest

from gradeflow.operators import feedback as fb
from gradeflow.operators import ingest
from gradeflow.operators.layout import infer_grading_layout
from gradeflow.schemas import GRID
from gradeflow.sources import grids
from gradeflow.sources.grids import read_csv_folder

PERSONS = "member_id string, group_id bigint, name string, mail string"
FEEDBACK = "exercise_num bigint, group_id bigint, reviewer_id string, reviewee_id string, score double, created_at timestamp_ntz"


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def tab(spark, cells):
    return spark.createDataFrame([("t", 1, "tab", r, c) for r, c in cells.items()], GRID)


def test_a_missing_row_ends_a_block(spark):
    sheet = {1: ["Exercise 4"], 3: ["Team", "Task 1 Points", "Malus"], 4: ["7", "1", ""], 6: ["8", "2", ""], 27: ["Team", "A", "Notes A"], 29: ["7", "", ""]}
    assert rows(infer_grading_layout(tab(spark, sheet)), "exercise_num", "n_tasks", "n_group_rows", "n_member_rows") == [(4, 1, 1, 0)]
    assert rows(infer_grading_layout(tab(spark, {1: ["Exercise 4"], 5: ["8"]})), "n_group_rows") == [(0,)]


def test_a_row_in_both_blocks_is_rejected_once(spark):
    sheet = {1: ["Exercise 4"], 2: [""], 3: ["Team", "Task 1 Points", "Malus"]} | {r: [str(r), "x", "x"] for r in range(4, 30)}
    rejected = ingest.grading_rejects(tab(spark, sheet))
    assert rejected.count() == rejected.select("row_num").distinct().count() == 26


@pytest.mark.parametrize("cutoff", ["2025-05-01\n", "2025-05-01 10:00:00\n", "٢٠٢٥-05-01", "2025-5-1", ""])
def test_other_cutoffs_are_refused(cutoff):
    with pytest.raises(ValueError):
        fb.parse_cutoff(cutoff)


def test_plain_csv_files(spark, tmp_path):
    (tmp_path / "b sheet.csv").write_text('1,"' + "x" * 200_000 + '"\n\n,2\n')
    (tmp_path / "a.csv").write_text("k\n")
    out = {(r.source_id, r.source_seq, r.row_num): r.cells for r in read_csv_folder(spark, str(tmp_path)).collect()}
    assert out[("a", 1, 1)] == ["k"]
    assert [len(out[("b sheet", 2, 1)][1]), out[("b sheet", 2, 2)], out[("b sheet", 2, 3)]] == [200_000, [""], ["", "2"]]


@pytest.mark.parametrize("short_file", [0, grids.SHORT_FILE])
@pytest.mark.parametrize("block_bytes", ["7", "40", "134217728"])
def test_csv_files_cut_anywhere_read_as_whole(spark, tmp_path, monkeypatch, block_bytes, short_file):
    monkeypatch.setattr(grids, "SHORT_FILE", short_file)
    # made-up cells with every character that quoting has to protect
    draw = random.Random(1)
    sheets = {name: [["".join(draw.choices('a,"\r\n é', k=draw.randint(0, 6))) for _ in range(3)] for _ in range(40)] for name in ("a+b", "ü 50%", "c")}
    sheets["c"][3] = ['"' * 20_001, "", ""]
    for name, records in sheets.items():
        with (tmp_path / f"{name}.csv").open("w", encoding="utf-8-sig", newline="") as out:
            csv.writer(out, quoting=csv.QUOTE_MINIMAL).writerows(records)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        out = {(r.source_id, r.row_num): r.cells for r in read_csv_folder(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert out == {(name, i): cells for name, records in sheets.items() for i, cells in enumerate(records, 1)}


@pytest.fixture
def course(spark):
    persons = spark.createDataFrame([("A", 5, "Ida", "i@x"), ("B", 5, "Joe", "j@x"), ("A", 6, "Kim", "k@x")], PERSONS)
    due, after = dt.datetime(2025, 5, 1, 23, 59, 59), dt.datetime(2025, 5, 2)
    ratings = [(1, 5, "A", "B", 2.0, due), (1, 5, "A", "B", 2.0, due), (1, 5, "B", "A", 5.0, after), (1, 5, "B", "B", 4.0, after), (1, 5, "a", "B", 1.0, after), (1, 9, "A", "A", 1.0, after)]
    exercises = spark.createDataFrame([(1, dt.date(2025, 4, 20), due)], "exercise_num bigint, release_date date, due_date timestamp_ntz")
    return persons, spark.createDataFrame(ratings, FEEDBACK), exercises


def test_feedback_by_hand(course):
    persons, feedback, exercises = course
    # the due second is on time, midnight is late; "a" is nobody's slot and group 9 has no people
    assert rows(fb.late_feedback_submissions(feedback, exercises, persons), "name") == [("Joe",)]
    assert rows(fb.non_submitting_students(persons, exercises, feedback), "name") == [("Kim",)]
    assert rows(fb.students_without_feedback(persons, feedback, 1), "name") == [("Kim",)]
    assert rows(fb.feedback_later_than(persons, feedback, "2025-05-02", 1), "name") == [("Ida",), ("Joe",)]
    assert rows(fb.feedback_later_than(persons, feedback, "2025-05-02", 1, scope="reviewer"), "name") == [("Joe",)]
    assert rows(fb.feedback_score_below(persons, feedback, 3, 1), "reviewer_name", "score") == [("Ida", 2.0)]
    spread = fb.feedback_score_distribution(persons, feedback)
    assert rows(spread, "name", "n_ratings", "mean_score", "stddev_score", "teammates_mean_score") == [("Ida", 1, 5.0, 0.0, 3.0), ("Joe", 2, 3.0, 1.0, 5.0)]
