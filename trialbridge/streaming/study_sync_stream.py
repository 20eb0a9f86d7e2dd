"""The study sync as a restartable stream over landed result pages.

Of each micro-batch of newly landed pages the eligible rows are staged,
partitioned by a hash bucket of the extract and by batch id (a replayed batch
overwrites its own folders), together with one small summary row per page; the
pages themselves are not kept. Extracts touched by the batch are judged on the
staged summaries of their buckets; those that are complete now and were not
emitted before have their staged rows written to their own ``extract_id=`` folder
(overwritten on replay), are recorded as emitted, and only then is the cursor
appended. Progress lives in the stream's checkpoint, so a restart resumes at
the first unfinished batch: no row is written twice and none is lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialbridge import rules
from trialbridge.operators.incremental import study_sync_rows
from trialbridge.session import exists, read_existing, shared_dir
from trialbridge.sinks import files
from trialbridge.sources import pages as page_source
from trialbridge.streaming.common import buckets_of, checkpoint_dir, read_stream, run_until_caught_up, stage, staged

_EMITTED_SCHEMA = T.StructType([T.StructField("extract_id", T.LongType()), T.StructField("batch_id", T.LongType())])


def _process_batch(spark: SparkSession, out_root: str, cursor: str, batch: DataFrame, batch_id: int) -> None:
    batch = batch.persist()
    staging = os.path.join(out_root, "staging")
    summaries_path = os.path.join(out_root, "page_summaries")
    buckets = buckets_of(batch, "extract_id")
    # All that the batch can ever add to the output.
    stage(study_sync_rows(page_source.landed_records(batch), cursor), staging, "extract_id", batch_id)
    stage(page_source.page_summary(batch), summaries_path, "extract_id", batch_id)
    touched = batch.select("extract_id").distinct()
    summary_columns = ["extract_id", "page_no", "bad", "all_next_null", "all_next_set", "records", "bad_401"]
    summaries = (staged(spark, summaries_path, buckets, summary_columns).join(touched, "extract_id", "left_semi")
                 .groupBy("extract_id", "page_no")
                 .agg(F.bool_or("bad").alias("bad"), F.bool_and("all_next_null").alias("all_next_null"),
                      F.bool_and("all_next_set").alias("all_next_set"), F.max("records").alias("records"),
                      F.bool_or("bad_401").alias("bad_401")))
    complete = page_source.summarize_extracts(summaries).where("complete").select("extract_id")
    emitted_path = os.path.join(out_root, "emitted")
    if exists(spark, emitted_path):
        # A replay of this batch redoes its own extracts: it may have died before the cursor was stored.
        others = spark.read.schema(_EMITTED_SCHEMA).parquet(emitted_path).where(F.col("batch_id") != batch_id)
        complete = complete.join(others, "extract_id", "left_anti")
    # Materialised before the emitted log changes: a lazy plan would be
    # re-evaluated against the updated log and come out empty.
    complete = complete.checkpoint()
    if complete.isEmpty():
        batch.unpersist()
        return
    done_buckets = buckets_of(complete, "extract_id")
    columns = [*page_source.LOCATOR, *page_source.RECORD_COLUMNS]
    rows = staged(spark, staging, done_buckets, columns)
    if rows is not None:
        rows = page_source.once(rows.join(complete, "extract_id", "left_semi"))
    else:  # no eligible row has landed yet
        rows = study_sync_rows(page_source.landed_records(batch.limit(0)), cursor)
    rows = rows.checkpoint()
    files.write_extracts(rows, os.path.join(out_root, "output"))
    complete.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(emitted_path)
    mark = rows.agg(F.max("modified_date__v").alias("m")).first()["m"]
    if mark is not None:
        files.append_cursor(spark, os.path.join(out_root, "_cursor"), "study_sync", batch_id, mark)
    batch.unpersist()


def start(spark: SparkSession, pages_path: str, out_root: str, cursor: str = rules.DEFAULT_CURSOR,
          max_files_per_trigger: int | None = None):
    """Start the stream over ``pages_path``; processes what has landed, then stops."""
    shared_dir(spark)
    stream = read_stream(spark, pages_path, page_source.PAGE_SCHEMA, max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(lambda df, bid: _process_batch(spark, out_root, cursor, df, bid))
            .option("checkpointLocation", checkpoint_dir(out_root))
            .trigger(availableNow=True)
            .start())


def result(spark: SparkSession, out_root: str) -> DataFrame:
    """Every row the stream has written, in the study sync's columns."""
    cols = [*page_source.LOCATOR, *page_source.RECORD_COLUMNS]
    written = read_existing(spark, os.path.join(out_root, "output"))
    if written is None:
        schema = study_sync_rows(spark.createDataFrame([], page_source.scan_study_pages(
            spark.createDataFrame([], page_source.PAGE_SCHEMA)).schema)).schema
        return spark.createDataFrame([], schema).select(*cols)
    return written.withColumn("extract_id", F.col("extract_id").cast("long")).select(*cols)


def stored_cursor(spark: SparkSession, out_root: str):
    """The cursor the stream has stored so far (null before any write)."""
    return files.current_cursor(spark, os.path.join(out_root, "_cursor"), "study_sync", None)


def run(spark: SparkSession, pages_path: str, out_root: str, cursor: str = rules.DEFAULT_CURSOR,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until it has caught up, then return what it wrote."""
    run_until_caught_up(start(spark, pages_path, out_root, cursor, max_files_per_trigger))
    return result(spark, out_root)
