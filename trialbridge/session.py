"""Session helpers: building a session, locating tables and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8, app: str = "trialbridge") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed table ``name`` of the folder ``base`` (one Parquet dataset per table)."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streams keep their progress there and iterative jobs cut lineage there.
    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is created and registered; on a cluster the
    setting is required, because a machine-local folder would not survive an
    executor loss.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    path = tempfile.mkdtemp(prefix="trialbridge-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().removeprefix("file:")


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a Parquet folder on any file system that Spark reads, or None if it is missing or holds no data."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder exists and holds data (see ``read_existing``)."""
    return read_existing(spark, path) is not None


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, path: str) -> DataFrame:
    """The rows written to a new folder and read back, for results that are used more than once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
