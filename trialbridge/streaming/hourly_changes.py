"""Hourly assignment changes by change time, counted as rows stream in.

A row is late when it landed more than two days after its change; late rows
are counted per hour but left out of the change counts. Each micro-batch is
pre-aggregated to (hour, id) counts and per-hour late counts and written once
per batch id (overwritten on replay); the hourly result folds these partial
counts, which is exact for distinct ids too and independent of batch
boundaries and landing order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.session import exists
from trialbridge.streaming.common import checkpoint_dir, read_stream, run_until_caught_up

PARTIAL_SCHEMA = "window_start timestamp, id long, changes long, late long"


def _partials(rows: DataFrame, late_seconds: int) -> DataFrame:
    lag = F.unix_micros("landed_at") - F.unix_micros("modified_date__v")
    keyed = (rows.where(F.col("modified_date__v").isNotNull())
             .select(F.window("modified_date__v", "1 hour").start.alias("window_start"), "id",
                     (lag > F.lit(late_seconds * 1_000_000)).alias("is_late")))
    on_time = (keyed.where(~F.col("is_late")).groupBy("window_start", "id")
               .agg(F.count("*").alias("changes")).withColumn("late", F.lit(0).cast("long")))
    late = (keyed.where(F.col("is_late")).groupBy("window_start")
            .agg(F.count("*").alias("late"))
            .select("window_start", F.lit(None).cast("long").alias("id"), F.lit(0).cast("long").alias("changes"),
                    "late"))
    return on_time.unionByName(late)


def start(spark: SparkSession, persons_path: str, out_root: str, late_seconds: int = rules.LATE_LANDING_SECONDS,
          max_files_per_trigger: int | None = None):
    """Start the stream over assignment rows; it processes what has landed, then stops."""
    schema = spark.read.parquet(persons_path).schema
    stream = read_stream(spark, persons_path, schema, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        _partials(batch, late_seconds).write.mode("overwrite").parquet(
            os.path.join(out_root, "partials", f"batch={batch_id}"))

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir(out_root))
            .trigger(availableNow=True).start())


def result(spark: SparkSession, out_root: str) -> DataFrame:
    """Hourly counts folded from the stored partial counts."""
    path = os.path.join(out_root, "partials")
    if not exists(spark, path):
        return spark.createDataFrame([], "window_start timestamp, changes long, distinct_ids long, late_dropped long")
    parts = spark.read.schema(PARTIAL_SCHEMA).parquet(os.path.join(path, "batch=*"))
    return (parts.groupBy("window_start")
            .agg(F.sum("changes").alias("changes"),
                 F.count_distinct(F.when(F.col("changes") > 0, F.col("id"))).alias("distinct_ids"),
                 F.sum("late").alias("late_dropped")))


def run(spark: SparkSession, persons_path: str, out_root: str, late_seconds: int = rules.LATE_LANDING_SECONDS,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until it has caught up, then return the hourly counts."""
    run_until_caught_up(start(spark, persons_path, out_root, late_seconds, max_files_per_trigger))
    return result(spark, out_root)
