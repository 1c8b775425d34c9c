"""Session settings and shared output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "lodestone", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings every job here assumes: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def pin_utc(spark: SparkSession) -> None:
    """Dates and times are read and written in UTC; every job pins the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A cluster session must name one. A local-mode session without one (a single machine,
    as in tests) gets a new scratch folder of its own."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        path = tempfile.mkdtemp(prefix="lodestone-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def pinned(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder, so that all its readers see the same
    rows in the same partitions, and a lost executor doesn't change them."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/lodestone-out/{name}-{uuid.uuid4().hex[:12]}"
