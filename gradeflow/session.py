"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "gradeflow") -> SparkSession:
    """Build (or reuse) a local session configured like the jobs expect.

    Adaptive execution stays on so that joins against small inputs become
    broadcast joins only after Spark has measured them, and shuffle
    partitions are coalesced at run time.  The UI is off.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as it is.  Only a local session without that setting gets a fresh folder
    of its own, because a machine-local folder is meaningless to executors of
    a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="gradeflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/gradeflow/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return the stored copy.

    Used where one derived table feeds several branches of a plan that
    Spark cannot share (their column sets differ), so it would otherwise be
    recomputed per branch; the stored copy also cuts the lineage, so a lost
    executor costs a re-read instead of a recomputation from the sheets.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_columns(df):
    """As :func:`materialize`, in Parquet: smaller, readers take only the columns they need, and Spark knows its size."""
    path = f"{work_dir(df.sparkSession, 'stored')}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
