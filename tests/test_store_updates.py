"""Updates of one store, the corrections they ignore, and rejected rows of a stream; all names and sheets are made up."""

import pytest
from pyspark.sql import functions as F

from conftest import grid
from gradeflow.operators import ingest
from gradeflow.operators.corrections import ignored_corrections
from gradeflow.plans import commands, pipelines, store_jobs
from gradeflow.schemas import STORE_SCHEMAS
from gradeflow.session import work_dir
from gradeflow.sources import store
from gradeflow.streaming import ratings as streams


def tables(spark, **rows):
    """The eight stored tables with the given rows; times are given as text."""
    out = {}
    for name, schema in STORE_SCHEMAS.items():
        plain = ", ".join(f"{f.name} {'string' if 'time' in f.dataType.simpleString() or 'date' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in schema)
        out[name] = spark.createDataFrame(rows.get(name, []), plain).select(*[F.col(f.name).cast(f.dataType) for f in schema])
    return out


ROSTER = {1: ["t"], 3: ["h"], 4: ["1", "Other", "Bo", "", "", "other@x", "bo@x", "", ""]}
FORM = {
    1: ["Timestamp", "Id", "Name", "A", "B", "C", "D"],
    2: ["1/5/2025 10:00:00", "1B", "Bo", "2 weak", "Teammate does not exist", "Teammate does not exist", "Teammate does not exist"],
    3: ["soon", "1B", "Bo", "1", "1", "1", "1"],
}


def test_commands_see_both_updates_and_a_repeat_changes_nothing(spark):
    base, root = work_dir(spark, "base_test"), work_dir(spark, "update_test")
    stored = tables(spark, course_groups=[(1,)], persons=[("A", 1, "Ann", "ann@x")], feedback=[(3, 1, "B", "A", 5.0, "2025-04-01 00:00:00")])
    for name, df in stored.items():
        df.write.parquet(store.table_path(base, name))
    roster, form = grid(spark, "r", 1, "roster", ROSTER), grid(spark, "f", 1, "exercise 3", FORM)
    seen = []
    for _ in range(2):
        store_jobs.update_store(spark, root, base, roster, form)
        printed = commands.printed_commands(spark, store.open_store(spark, root, base=base), 3, "2025-04-30 23:59:59", 3, 1)
        seen.append(sorted(map(tuple, printed.collect())))
    assert seen[0] == seen[1]
    lines = {c: [line for name, line in seen[0] if name == c] for c, _ in seen[0]}
    assert lines["without_feedback"] == ["Ann, ann@x"]
    assert len(lines["less_than"]) == 1 and "Bo" in lines["less_than"][0] and "2.0" in lines["less_than"][0]
    assert len(lines["points_summary"]) == 1 and "Bo" in lines["points_summary"][0]


def test_a_stopped_update_leaves_the_previous_state(spark):
    root = work_dir(spark, "stopped_test")
    good = tables(spark, course_groups=[(1,)], persons=[("A", 1, "Ann", "ann@x")])
    store.write_snapshot(spark, root, good)
    broken = good["persons"].withColumn("name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store.write_snapshot(spark, root, {"course_groups": good["course_groups"].limit(0), "persons": broken})
    now = store.open_store(spark, root)
    assert now["course_groups"].count() == 1 and now["persons"].first().name == "Ann"


def test_an_update_writes_only_what_the_sheets_change(spark):
    base, root = work_dir(spark, "partial_base_test"), work_dir(spark, "partial_test")
    ratings = [(2, 1, "B", "A", 4.0, "2025-04-01 00:00:00"), (3, 1, "B", "A", 5.0, "2025-04-01 00:00:00"), (3, 9, "A", "B", 3.0, "2025-04-02 00:00:00")]
    stored = tables(spark, course_groups=[(1,), (7,)], persons=[("A", 1, "Ann", "ann@x")], feedback=ratings)
    for name, df in stored.items():
        df.write.parquet(store.table_path(base, name))
    roster, form = grid(spark, "r", 1, "roster", ROSTER), grid(spark, "f", 1, "exercise 3", FORM)
    bag = lambda df: sorted(map(str, df.collect()))
    want = bag(store_jobs.upsert_ratings(stored["feedback"], ingest.load_ratings(form)))
    for repeat in range(2):
        store_jobs.add_people(spark, root, base, roster)
        people = store.read_table(spark, store.latest_snapshot(spark, root), "persons")
        assert [r.name for r in people.collect()] == ([] if repeat else ["Bo"])
        store_jobs.refresh_feedback(spark, root, base, form)
        written = store.read_table(spark, store.latest_snapshot(spark, root), "feedback")
        assert {r.exercise_num for r in written.collect()} == {3}
        now = store.open_store(spark, root, base=base)
        assert bag(now["feedback"]) == want and now["course_groups"].count() == 2
        assert sorted(r.name for r in now["persons"].collect()) == ["Ann", "Bo"]
    # forms without a single readable rating leave everything as it is
    store_jobs.refresh_feedback(spark, root, base, grid(spark, "g", 2, "exercise 4", {1: FORM[1], 2: FORM[3]}))
    assert bag(store.open_store(spark, root, ["feedback"], base)["feedback"]) == want


def grading_tab(spark, number, points):
    """A made-up tab with one task."""
    cells = {1: [f"Exercise {number}"], 3: ["Team", "Task 1 Points", "Malus", "Total", "Task 1 Notes", "Malus Notes"]}
    cells |= {4 + i: [group, value, "", "", "", ""] for i, (group, value) in enumerate(points.items())}
    return grid(spark, f"tab{number}", number, "tab", cells | {27: ["Team", "A", "Notes A"], 28: ["1", "-1", ""]})


def test_replaced_grades_write_only_their_exercise(spark):
    base, root = work_dir(spark, "grades_base_test"), work_dir(spark, "grades_test")
    people, results = [("A", 1, "Ann", "ann@x"), ("A", 2, "Bo", "bo@x")], [(1, 1, 1, 5.0, ""), (2, 1, 1, 6.0, ""), (2, 1, 2, 7.0, "")]
    for name, df in tables(spark, persons=people, task_results=results, group_malus=[(2, 2, -3.0, "")]).items():
        df.write.parquet(store.table_path(base, name))
    before_and_after = lambda tab: sorted((r.exercise_num, r.name, r.points_before, r.points_after) for r in pipelines.grades_before_and_after(spark, base, tab, root).collect())
    first = before_and_after(grading_tab(spark, 2, {"1": "9"}))
    # the second group and its penalty are gone from the tab
    assert first == [(1, "Ann", 5.0, 5.0), (2, "Ann", 6.0, 8.0), (2, "Bo", 4.0, None)]
    assert before_and_after(grading_tab(spark, 2, {"1": "9"})) == [(1, "Ann", 5.0, 5.0), (2, "Ann", 8.0, 8.0)]
    snapshot = store.latest_snapshot(spark, root)
    written = spark.read.parquet(store.table_path(snapshot, "task_results"))
    assert [r.exercise_num for r in written.collect()] == [2]
    # a stopped replacement changes nothing
    with pytest.raises(Exception, match="stopped"):
        broken = store.read_table(spark, snapshot, "task_results").withColumn("notes", F.raise_error(F.lit("stopped")).cast("string"))
        store.write_snapshot(spark, root, {"task_results": broken}, exercises=[2])
    assert before_and_after(grading_tab(spark, 3, {"2": "1"})) == [(1, "Ann", 5.0, 5.0), (2, "Ann", 8.0, 8.0), (3, "Ann", None, -1.0), (3, "Bo", None, 1.0)]
    assert {tuple(r) for r in store.open_store(spark, root, ["tasks"], base)["tasks"].collect()} == {(1, 2), (1, 3)}


def test_ignored_corrections(spark):
    stored = tables(
        spark,
        persons=[("A", 1, "Ann", "ann@x"), ("A", 1, "Ann", "ann@x"), ("B", 1, "Bo", "bo@x")],
        exercises=[(1, "2025-04-01", "2025-04-08 23:59:59")],
        task_results=[(1, 1, 1, None, None), (1, 2, 1, 2.0, ""), (1, 3, 1, None, "x")],
    )
    sheets = tables(
        spark,
        persons=[("A", 1, "ann", "ann@x"), ("C", 1, "Cy", "cy@x")],
        exercises=[(1, "2025-04-01", "2025-04-09 23:59:59")],
        task_results=[(1, 1, 1, -0.5, ""), (1, 2, 1, 2.0, None), (1, 3, 1, None, "x ")],
    )
    names = ("persons", "exercises", "task_results")
    found = ignored_corrections(stored, {n: sheets[n] for n in names}).collect()
    assert sorted(map(tuple, found)) == [
        ("exercises", "1", "due_date", "2025-04-08 23:59:59", "2025-04-09 23:59:59"),
        ("persons", "1|A", "name", "Ann", "ann"),
        ("task_results", "1|1|1", "points_awarded", None, "-0.5"),
        ("task_results", "1|3|1", "notes", "x", "x "),
    ]


def test_stream_quarantine_resumes_without_repeats(spark):
    folders = {n: work_dir(spark, f"arrivals_{n}") for n in ("early", "late")}
    run = work_dir(spark, "quarantine_test")
    for part in (1, 2):
        for name, folder in folders.items():
            grid(spark, f"{name}-{part}", part, "exercise 3", FORM).coalesce(1).write.mode("append").parquet(folder)
        streams.start_quarantine(spark, folders, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    found = streams.read_stream_quarantine(spark, f"{run}/out").select("grid", "source_id", "row_num").collect()
    assert sorted(map(tuple, found)) == [(n, f"{n}-{part}", 3) for n in ("early", "late") for part in (1, 2)]
