"""Sheets that load wholly or not at all, and responses of students who count as missing; all sheets are made up."""

from pyspark.sql import functions as F

import sheets
from conftest import grid
from gradeflow.plans import pipelines, store_jobs
from gradeflow.session import work_dir
from gradeflow.sources import store

X = sheets.X


def test_one_bad_row_refuses_its_sheet_or_block_and_no_other(spark):
    root = work_dir(spark, "strict_test")
    calendar = sheets.calendar(spark).unionByName(grid(spark, "cal2", 2, "More dates", {1: ["s"], 2: ["4", "1.5.2025", "2.5.2025"], 3: ["5", "soon", "3.5.2025"]}))
    later = grid(spark, "cal3", 3, "Corrected dates", {1: ["s"], 2: ["4", "1.6.2025", "2.6.2025"]})
    bad_members = sheets.grading(spark)
    cells = F.when((F.col("row_num") == 30), F.array(F.lit("3"), F.lit("lots"))).otherwise(F.col("cells"))
    bad_members = bad_members.withColumn("cells", cells)
    untitled = sheets.grading(spark).withColumns({"source_id": F.lit("untitled"), "cells": F.when(F.col("row_num") == 1, F.array(F.lit("Exercise"))).otherwise(F.col("cells"))})
    roster = grid(spark, "roster", 1, "Groups", {3: ["Team"], 4: ["1", "Ada", "", "", "", "ada@example.org", "", "", ""]}, width=9)
    form = grid(spark, "form", 1, "exercise 2", {1: ["Timestamp"], 2: ["1/5/2025 10:00:00", "1A", "Ada", "5", X, X, X], 3: ["soon", "1A", "Ada", "5", X, X, X]}, width=7)
    verdicts = store_jobs.rebuild_strictly(spark, calendar.unionByName(later), roster, form, bad_members.unionByName(untitled), root)
    assert sorted(map(tuple, verdicts.collect()), key=str) == sorted([
        ("calendar_rows", "cal", "sheet", True, None),
        ("calendar_rows", "cal2", "sheet", False, 3),
        ("calendar_rows", "cal3", "sheet", True, None),
        ("roster_rows", "roster", "sheet", True, None),
        ("form_rows", "form", "sheet", False, 3),
        ("grading_rows", "grade_e2", "groups", True, None),
        ("grading_rows", "grade_e2", "members", False, 30),
        ("grading_rows", "untitled", "groups", False, 1),
        ("grading_rows", "untitled", "members", False, 1),
    ], key=str)
    now = store.open_store(spark, root)
    assert str(now["exercises"].filter("exercise_num = 4").first().release_date) == "2025-06-01"  # the later sheet supplies it
    assert now["exercises"].filter("exercise_num = 5").count() == 0
    assert now["persons"].count() == 1 and now["feedback"].count() == 0
    assert now["tasks"].count() == 2 and now["task_results"].count() == 6 and now["person_malus"].count() == 0


def test_responses_by_name_of_missing_students(spark):
    calendar = grid(spark, "cal", 1, "dates", {1: ["s"], 2: ["2", "1.5.2025", "9.5.2025"]})
    roster = grid(spark, "roster", 1, "Groups", {
        3: ["Team"],
        4: ["1", "Ada Groß", "Ben", "", "", "ada@example.org", "ben@example.org", "", ""],
        5: ["2", "Ben", "Cy", "", "", "ben2@example.org", "cy@example.org", "", ""],
    }, width=9)
    form = grid(spark, "f", 1, "exercise 2", {
        1: ["Timestamp"],
        2: ["1/5/2025 10:00:00", "7A", " ADA GROSS ", "5", X, X, X],  # mistyped id
        3: ["soon", "1B", "Ben", "5", X, X, X],  # rejected, but the id says which Ben
        4: ["1/5/2025 10:00:00", "2B", "Cy", "5", X, X, X],  # submitted
        5: ["1/5/2025 10:00:00", "9Z", "cy", "5", X, X, X],  # Cy is not missing
        6: ["soon", "", "ben", "5", X, X, X],  # either Ben
        7: ["soon", "1A", " ", "5", X, X, X],
    }, width=7)
    found = pipelines.sheets_to_missing_but_submitted(calendar, roster, form)
    assert sorted((r.row_num, r.group_id, r.member_id, r.typed_id) for r in found.collect()) == [
        (2, 1, "A", "7A"), (3, 1, "B", "1B"), (6, 1, "B", ""), (6, 2, "A", ""),
    ]
