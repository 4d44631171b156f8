"""Totals kept over several merges, questions asked through SQL functions, and folded changes of a stream."""

import os

import pytest
from pyspark.sql import functions as F

from gradeflow import jobs
from gradeflow.operators import feedback as fb
from gradeflow.operators import ingest
from gradeflow.plans import commands, store_jobs
from gradeflow.session import work_dir
from gradeflow.sources import store
from gradeflow.streaming import ratings as streams

GRADES = ["task_results", "group_malus", "person_malus"]


def bag(df):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_added_grades_give_the_points_of_a_merge(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = bag(jobs.update_point_totals(spark, path))
    assert got and got == bag(jobs.points_after_grading_merge(spark, path))


def test_a_merge_writes_new_rows_only(spark, data_root):
    base, root = os.path.join(data_root, "odd"), work_dir(spark, "added_test")
    grading = spark.read.parquet(f"{base}/grading_rows.parquet")
    for _ in range(2):
        store_jobs.add_grades(spark, root, base, grading)
    assert store.read_table(spark, store.latest_snapshot(spark, root), "task_results").count() == 0
    stored, new = store.read_table(spark, base, "task_results"), ingest.load_task_results(grading)
    merged = store_jobs.insert_if_absent(stored, new, ["exercise_num", "task_id", "group_id"])
    assert bag(store.open_store(spark, root, ["task_results"], base)["task_results"].distinct()) == bag(merged)


def test_sql_functions_answer_like_the_jobs(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    people, ratings = store.read_table(spark, path, "persons"), store.read_table(spark, path, "feedback")
    assert jobs.students_to_contact(spark, path).select("reason").distinct().count() == 3
    cutoff = "TIMESTAMP_NTZ '2025-04-30 23:59:59'"
    for call, want in {
        "students_without_feedback(3)": fb.students_without_feedback(people, ratings, 3),
        f"feedback_later_than({cutoff}, 3)": fb.feedback_later_than(people, ratings, jobs.CUTOFF, 3),
        f"feedback_by_reviewer_later_than({cutoff}, 3)": fb.feedback_later_than(people, ratings, jobs.CUTOFF, 3, scope="reviewer"),
        "feedback_score_below(2.5, 3)": fb.feedback_score_below(people, ratings, 2.5, 3),
    }.items():
        got = spark.sql(f"SELECT * FROM {call}")
        assert sorted(got.columns) == sorted(want.columns)
        assert want.count() and bag(got.select(*want.columns)) == bag(want), call
    assert set(commands.SQL_FUNCTIONS) <= {f.name for f in spark.catalog.listFunctions()}


def test_folded_changes_read_like_all_changes(spark, data_root):
    run = work_dir(spark, "fold_test")
    assert streams.read_merged_ratings(spark, f"{run}/out").count() == 0  # before the first batch
    rows = spark.read.parquet(f"{data_root}/odd/form_rows.parquet")
    want = bag(ingest.merge_latest_ratings(ingest.load_ratings(rows)))
    for part in range(2):  # the second start goes on from the first one's checkpoint
        rows.filter(F.crc32("source_id") % 2 == part).repartition(3, "row_num").write.mode("append").parquet(f"{run}/in")
        for q in streams.start_rating_upsert(spark, f"{run}/in", f"{run}/out", f"{run}/checkpoint", max_files_per_trigger=1, fold_every=2):
            q.awaitTermination()
    assert spark.read.json(f"{run}/out/folds").count() >= 2
    assert bag(streams.read_merged_ratings(spark, f"{run}/out")) == want
    # a batch that is repeated after its fold folds again, from the base before it
    last = spark.read.json(f"{run}/out/folds").agg(F.max("upto")).first()[0]
    streams._fold(spark, f"{run}/out", last)
    assert bag(streams.read_merged_ratings(spark, f"{run}/out")) == want
