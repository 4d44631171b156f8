"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gradeflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return the written table.

    Later steps read only the columns they need, nothing is computed twice, and a lost executor costs a
    re-read instead of the whole lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shipped(df: DataFrame, weight: str = "1", limit: int = 2_000_000) -> DataFrame:
    """Let a join broadcast ``df``, a stored table of a few numbers a row, if it is small enough for every task.

    ``weight`` says how many numbers a row holds; beyond ``limit`` of them the join shuffles both sides.
    """
    size = df.agg(F.sum(F.expr(weight))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """Connected components of an undirected graph: one row (node, component) per node of ``edges``.

    ``component`` is the smallest node of the component.  Every round links each node's larger neighbours,
    then its smaller ones, to the smallest node it knows, which shrinks any graph to stars in a number of
    rounds that grows with the logarithm of its size.  Smallest neighbours are aggregated before the
    shuffle and stored before they are joined back, so that Spark can split a node with very many neighbours
    over tasks.  Null ends and loops add nothing.
    """
    a, b = F.col(left), F.col(right)

    def written(df: DataFrame) -> tuple[DataFrame, dict]:
        seen = Observation()
        return stored(df.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("digest")), "edges"), seen.get

    edges, now = written(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "large")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        before = now
        edges, now = written(small.where("u != v").distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
