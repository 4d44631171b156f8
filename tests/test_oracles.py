"""Each store query against its reference SQL, run by DuckDB over the same tables."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from gradeflow import jobs

E = jobs.EXERCISE


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("name", ["feedback_later_than", "late_feedback_submissions", "load_ratings", "cli_later_than"])
def test_session_time_zone_does_not_move_times(spark, data_root, name):
    job, path = getattr(jobs, name), os.path.join(data_root, "sf0.01")
    usual = _bag(job(spark, path).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert usual and _bag(job(spark, path).collect()) == usual
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
