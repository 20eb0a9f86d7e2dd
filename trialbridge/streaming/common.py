"""Shared pieces of the streaming jobs: file sources and run folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trialbridge.session import read_existing


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a landed table.

    The source needs a directory or a glob; a pattern whose last character is a
    one-character class matches exactly the table's own file or folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landed table, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def checkpoint_dir(out_root: str) -> str:
    """Where a stream below ``out_root`` keeps its progress."""
    return os.path.join(out_root, "_checkpoint")


STAGING_BUCKETS = 256


def bucket_of(key: str) -> F.Column:
    """The staging bucket of a key column."""
    return F.pmod(F.xxhash64(key), F.lit(STAGING_BUCKETS)).cast("int")


def buckets_of(batch: DataFrame, key: str) -> list[int]:
    """The staging buckets a micro-batch touches (at most ``STAGING_BUCKETS`` numbers)."""
    return [r.b for r in batch.select(bucket_of(key).alias("b")).distinct().collect()]


def stage(batch: DataFrame, staging: str, key: str, batch_id: int) -> None:
    """Write a micro-batch below ``staging``, partitioned by a hash bucket of
    ``key`` and the batch id; a replayed batch overwrites its own partitions."""
    keyed = batch.withColumn("bucket", bucket_of(key)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    # Few files per bucket, but a large bucket is still written by several tasks.
    (keyed.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch_id").parquet(staging))


def staged(spark: SparkSession, staging: str, buckets: list[int], columns: list[str]) -> DataFrame | None:
    """Everything staged so far in the given buckets (partition-pruned read), or None if nothing was staged at all."""
    rows = read_existing(spark, staging)
    return None if rows is None else rows.where(F.col("bucket").isin(buckets)).select(*columns)
