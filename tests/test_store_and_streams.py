"""Store jobs, streams and CSV exports against brute-force versions and exact round trips.

Inputs are the odd-rows tables (nulls, repeated rows and repeated keys) and
hand-written sheets whose names and texts are made up for the tests.
"""

import collections
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import grid
from gradeflow import jobs
from gradeflow.operators import ingest
from gradeflow.plans import store_jobs
from gradeflow.schemas import STORE_KEYS
from gradeflow.session import work_dir
from gradeflow.sources import grids as grid_io
from gradeflow.sources import store
from gradeflow.streaming import ratings as streams

GRIDS = ("calendar_rows", "roster_rows", "form_rows", "grading_rows")


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def bag(df):
    return collections.Counter(tuple(_hashable(v) for v in r) for r in df.collect())


def test_sheet_exports_round_trip_exactly(spark, odd):
    want = None
    for name in GRIDS:
        part = grid_io.read_grid(spark, f"{odd}/{name}.parquet")
        want = part if want is None else want.unionByName(part)
    got = jobs.read_sheet_exports(spark, odd)
    assert bag(got) == bag(want)


def test_sheet_exports_keep_awkward_cells(spark):
    # Made-up cells with commas, quotes, line breaks, blanks and accents.
    rows = {
        1: ["Team", "Notes"],
        2: ["", ""],
        3: ["7", 'said "no", then\nleft'],
        5: ["  ", "Zoë, Łukasz"],
    }
    g = grid(spark, "sheet one", 3, "Tab with, comma", rows)
    out = work_dir(spark, "export_test")
    grid_io.write_sheet_exports(g, out)
    assert bag(grid_io.read_sheet_exports(spark, out)) == bag(g)


def test_short_sheets_share_folders_and_parts(spark):
    # Made-up sheets of one row. A folder, a checksum file or a part for each would cost more than its row.
    sheets = [(f"tab {i}/é", i, "", 1, [str(i)]) for i in range(600)]
    out = work_dir(spark, "export_test")
    grid_io.write_sheet_exports(spark.createDataFrame(sheets, grid_io.GRID), out)
    folder = out.removeprefix("file:") + "/files"
    written = [(path, name) for path, _, names in os.walk(folder) for name in names]
    assert len(written) == 600 and len({path for path, _ in written}) <= grid_io.EXPORT_FOLDERS
    assert len(list(grid_io._parse_files(iter([pd.DataFrame({"source_id": ["a", "b"], "content": [b"1\n", b"2\n"]})])))) == 1
    assert sorted(map(tuple, grid_io.read_sheet_exports(spark, out).select("source_id", "row_num").collect())) == sorted((s[0], 1) for s in sheets)


def _sheet_tables(odd):
    """The odd form rows split into one Arrow table per sheet, as exports arrive one by one."""
    table = pq.read_table(f"{odd}/form_rows.parquet")
    sources = table.column("source_id").to_pylist()
    return [table.filter([s == source for s in sources]) for source in sorted(set(sources))]


def test_late_alert_stream_equals_brute_force(spark, odd):
    got = jobs.stream_late_alerts(spark, odd)
    form_rows = grid_io.read_grid(spark, f"{odd}/form_rows.parquet")
    exercises = store.read_table(spark, odd, "exercises")
    late = [
        (r.exercise_num, r.group_id, r.reviewer_id, r.created_at, due[r.exercise_num])
        for due in [{e.exercise_num: e.due_date for e in exercises.collect()}]
        for r in ingest.load_ratings(form_rows).collect()
        if r.exercise_num in due and r.created_at.date() > due[r.exercise_num].date()
    ]
    want = collections.Counter(set(late))
    assert bag(got) == want


def test_feedback_update_sheet_by_sheet_equals_all_at_once_and_reload_changes_nothing(spark, odd):
    stored = store.read_table(spark, odd, "feedback")
    form_rows = grid_io.read_grid(spark, f"{odd}/form_rows.parquet")
    together = store_jobs.upsert_ratings(stored, ingest.load_ratings(form_rows))
    seqs = sorted({r.source_seq for r in form_rows.select("source_seq").distinct().collect()})
    current = stored
    for s in seqs:
        current = store_jobs.upsert_ratings(current, ingest.load_ratings(form_rows.filter(F.col("source_seq") == s)))
        current = current.checkpoint()
    assert bag(current) == bag(together)
    again = store_jobs.upsert_ratings(together, ingest.load_ratings(form_rows))
    assert bag(again) == bag(together)


def test_feedback_update_keeps_the_stored_rating_on_equal_times(spark):
    stored = spark.createDataFrame(
        [(2, 1, "A", "B", 4.0, "2025-05-01 10:00:00")],
        "exercise_num bigint, group_id bigint, reviewer_id string, reviewee_id string, score double, created_at string",
    ).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    # Made-up responses: one at the stored time, one a second later for another ratee.
    form = grid(spark, "f", 1, "exercise 2", {
        1: ["Timestamp", "Id", "Name", "A", "B", "C", "D"],
        2: ["1/5/2025 10:00:00", "1A", "x", "1", "1", "1", "1"],
        3: ["1/5/2025 10:00:01", "1A", "x", "Teammate does not exist", "Teammate does not exist", "2", "Teammate does not exist"],
    })
    merged = store_jobs.upsert_ratings(stored, ingest.load_ratings(form))
    got = {(r.reviewee_id, r.score) for r in merged.collect()}
    assert got == {("A", 1.0), ("B", 4.0), ("C", 2.0), ("D", 1.0)}


def test_parsed_responses_merge_like_their_ratings(spark):
    columns = "exercise_num bigint, group_id bigint, reviewer_id string, reviewee_id string, score double, created_at string"
    # Made-up ratings: an older, an equally old and a newer one, and two that no slot of the form can replace.
    rows = [
        (2, 1, "A", "A", 4.0, "2025-04-30 10:00:00"), (2, 1, "A", "B", 4.0, "2025-05-01 10:00:00"), (2, 1, "A", "C", 4.0, "2025-05-02 10:00:00"),
        (2, 1, "A", "E", 3.0, "2025-04-30 10:00:00"), (2, 1, "A", "E", 5.0, "2025-05-02 10:00:00"), (2, 1, "A", None, 2.0, "2025-04-30 10:00:00"),
    ]
    stored = spark.createDataFrame(rows + rows[:1], columns).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    form = grid(spark, "f", 1, "exercise 2", {
        1: ["1/5/2025 10:00:00", "1A", "x", "1", "1", "1", "Teammate does not exist"],
        2: ["1/5/2025 10:00:00", "1A", "x", "2", "2", "2", "2"],
        3: ["1/5/2025 10:00:00", "1B", "x", "1", "no number", "1", "1"],
    })
    merged = store_jobs.upsert_ratings(stored, ingest.parse_form_responses(form))
    assert {(r.reviewee_id, r.score) for r in merged.collect()} == {("A", 1.0), ("B", 4.0), ("C", 4.0), ("D", 2.0), ("E", 5.0), (None, 2.0)}
    assert sorted(map(str, merged.collect())) == sorted(map(str, store_jobs.upsert_ratings(stored, ingest.load_ratings(form)).collect()))
    # a response is unpivoted only after the merge, so it is one row to sort and shuffle
    merged.createOrReplaceTempView("merged_responses")
    plan = spark.sql("EXPLAIN SELECT * FROM merged_responses").first()[0]
    assert plan.index("Generate inline") < plan.index("Aggregate")


def test_roster_update_is_idempotent_and_never_replaces(spark, odd):
    groups = store.read_table(spark, odd, "course_groups")
    persons = store.read_table(spark, odd, "persons")
    roster = grid_io.read_grid(spark, f"{odd}/roster_rows.parquet")
    once = jobs.update_roster(spark, odd)
    stored = {(r.group_id, r.member_id): (r.name, r.mail) for r in persons.collect()}
    for r in once.collect():
        if (r.group_id, r.member_id) in stored:
            assert stored[(r.group_id, r.member_id)] == (r.name, r.mail)
    twice = store_jobs.update_roster(spark, groups, once, roster, work_dir(spark, "roster_test"))
    assert bag(twice) == bag(once)
    assert once.count() == once.select("group_id", "member_id").distinct().count()


def test_grading_merge_counts_match_brute_force(spark, odd):
    got = {r.table_name: (r.row_count, r.added_count) for r in jobs.merge_grading_into_store(spark, odd).collect()}
    grading = grid_io.read_grid(spark, f"{odd}/grading_rows.parquet")
    loaders = {
        "tasks": ingest.load_tasks,
        "task_results": ingest.load_task_results,
        "group_malus": ingest.load_group_malus,
        "person_malus": ingest.load_person_malus,
    }
    for name, load in loaders.items():
        keys = STORE_KEYS[name]
        stored = {tuple(r) for r in store.read_table(spark, odd, name).collect()}
        stored_keys = {tuple(r) for r in store.read_table(spark, odd, name).select(*keys).collect()}
        added = [r for r in load(grading).collect() if tuple(r[k] for k in keys) not in stored_keys]
        assert got[name] == (len(stored) + len(added), len(added)), name


def test_rebuild_counts_loaded_rows_and_rerun_gives_the_same_store(spark, odd):
    g = {n: grid_io.read_grid(spark, f"{odd}/{n}.parquet") for n in GRIDS}
    root = work_dir(spark, "rebuild_test")
    first = store_jobs.rebuild_course_store(spark, *[g[n] for n in GRIDS], root)
    tables, _ = store_jobs.load_all(*[g[n] for n in GRIDS])
    assert {r.table_name: r.row_count for r in first.collect()} == {n: df.count() for n, df in tables.items()}
    snapshot = store.latest_snapshot(spark, root)
    store_jobs.rebuild_course_store(spark, *[g[n] for n in GRIDS], root)
    newer = store.latest_snapshot(spark, root)
    assert newer != snapshot
    for name in tables:
        assert bag(store.read_table(spark, newer, name)) == bag(store.read_table(spark, snapshot, name)), name


def test_calendar_merge_keeps_stored_dates(spark, odd):
    stored = {tuple(r) for r in store.read_table(spark, odd, "exercises").collect()}
    merged = {tuple(r) for r in jobs.merge_calendar_into_store(spark, odd).collect()}
    assert stored <= merged
    assert len({r[0] for r in merged}) == len(merged)
