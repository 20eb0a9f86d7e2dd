"""Keyed current-state tables kept in buckets of Parquet files.

A row's bucket is a hash of its key. A merge reads only the buckets that its new
rows fall into, folds the rows in with a rule that picks one row per key, and
writes these buckets under the next version number; all others stay as they are.
Then one entry per written bucket is appended to the table's manifest. Readers
take each bucket's newest version in the manifest, so a merge that dies midway
leaves the table as it was. The pick rule must be order-independent and
idempotent (a maximum), which makes a repeated merge of the same rows a no-op.

Replaced bucket files are kept, so earlier versions stay readable.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialbridge.session import exists, shared_dir

MANIFEST_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("bucket", T.IntegerType()),
                                T.StructField("buckets", T.IntegerType())])
#: How many buckets a new table gets. More of them make small merges of a large table cheaper.
DEFAULT_BUCKETS = 64
BUCKET = "table_bucket"


def _version_dir(path: str, version: int) -> str:
    return os.path.join(path, f"v{version:010d}")


def manifest(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """The version in which each bucket was last written (up to ``version``); empty for a new table."""
    log = os.path.join(path, "_manifest")
    if not exists(spark, log):
        return {}
    entries = spark.read.schema(MANIFEST_SCHEMA).parquet(log)
    if version is not None:
        entries = entries.where(F.col("version") <= version)
    return {r["bucket"]: r["version"] for r in entries.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest committed version of the table, or None for a new table."""
    return max(manifest(spark, path).values(), default=None)


def _read(spark: SparkSession, path: str, buckets: dict[int, int]) -> DataFrame | None:
    if not buckets:
        return None
    return spark.read.parquet(*[os.path.join(_version_dir(path, v), f"{BUCKET}={b}") for b, v in sorted(buckets.items())])


def read_current(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The table's newest committed version (or an earlier one), or None for a new table."""
    return _read(spark, path, manifest(spark, path, version))


def _unseen(spark: SparkSession, path: str, updates: DataFrame, batch_col: str, committed: int) -> DataFrame:
    """The rows whose ``batch_col`` no committed merge has folded in."""
    seen_path = os.path.join(path, "_batches")
    if not exists(spark, seen_path):
        return updates
    seen = spark.read.parquet(seen_path).where(F.col("version") <= committed)
    return updates.join(seen.select(batch_col), batch_col, "left_anti")


def merge(spark: SparkSession, path: str, updates: DataFrame, pick: Callable[[DataFrame], DataFrame],
          batch_col: str | None = None, key: Sequence[str] = ("id",), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``updates`` into the table at ``path``; returns the new current version.

    ``pick`` keeps one row per ``key``. With ``batch_col`` (a snapshot id, or a
    row id), rows whose value an earlier merge already folded in are skipped,
    which makes a pick rule that adds up (such as a count) safe to apply to the
    same rows twice. ``buckets`` counts for a new table only.
    """
    shared_dir(spark)
    written = manifest(spark, path)
    before = max(written.values(), default=0)
    if written:
        buckets = spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(path, "_manifest")).first()["buckets"]
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    if batch_col is not None:
        updates = _unseen(spark, path, updates, batch_col, before)
    if written or batch_col is not None:
        # Read more than once below: for its buckets, its batches and the merge.
        updates = updates.checkpoint()
    combined = updates
    if written:
        touched = {r["b"] for r in updates.select(bucket.alias("b")).distinct().collect()}
        if not touched:
            return read_current(spark, path)
        current = _read(spark, path, {b: v for b, v in written.items() if b in touched})
        if current is not None:
            combined = current.unionByName(updates.select(*current.columns))
    version, target = before + 1, _version_dir(path, before + 1)
    merged = pick(combined).withColumn(BUCKET, bucket)
    # Few files per bucket, but a large bucket is still written by several tasks.
    merged.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").partitionBy(BUCKET).parquet(target)
    if batch_col is not None:
        (updates.select(batch_col).distinct().withColumn("version", F.lit(version).cast("long"))
         .write.mode("append").parquet(os.path.join(path, "_batches")))
    new = spark.read.schema(merged.schema).parquet(target)
    entries = new.select(F.lit(version).cast("long").alias("version"), F.col(BUCKET).alias("bucket"),
                         F.lit(buckets).alias("buckets")).distinct()
    entries.coalesce(1).write.mode("append").parquet(os.path.join(path, "_manifest"))
    current = read_current(spark, path)
    return new.drop(BUCKET) if current is None else current
