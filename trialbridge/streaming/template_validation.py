"""Template validation as a stream: each template row is judged as its file lands.

The template rows are a stream; the target's study-site sets and the user
directories are static lookups joined to it (stream-static joins). The
verdicts go to a Parquet file sink, whose commit log together with the
stream's checkpoint emits each verdict exactly once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trialbridge.operators import directory, sites, validation
from trialbridge.session import exists, shared_dir
from trialbridge.streaming.common import checkpoint_dir, read_stream, run_until_caught_up


def start(spark: SparkSession, template_path: str, cdms_study: DataFrame, user_account: DataFrame, out_root: str,
          max_files_per_trigger: int | None = None):
    """Start the stream. The lookups are derived once, when the stream starts,
    and checkpointed, so a micro-batch joins small ready tables instead of
    decoding the snapshot and de-duplicating the directories again."""
    shared_dir(spark)
    schema = spark.read.parquet(template_path).schema
    stream = read_stream(spark, template_path, schema, max_files_per_trigger)
    site_sets = sites.study_site_sets(cdms_study).checkpoint()
    user_keys = directory.distinct_user_keys(user_account).checkpoint()
    verdicts = validation.validate_first_error(stream, site_sets, user_keys)
    return (verdicts.writeStream.format("parquet").option("path", os.path.join(out_root, "verdicts"))
            .option("checkpointLocation", checkpoint_dir(out_root)).trigger(availableNow=True).start())


VERDICT_SCHEMA = ("source_file string, row_idx bigint, row_number bigint, user_name string, study string, "
                  "error_code string, missing_sites array<string>, message string")


def result(spark: SparkSession, out_root: str) -> DataFrame:
    """Every verdict the stream has written."""
    path = os.path.join(out_root, "verdicts")
    if not exists(spark, path):
        return spark.createDataFrame([], VERDICT_SCHEMA)
    return spark.read.parquet(path).select(*validation.VERDICT_COLUMNS)


def run(spark: SparkSession, template_path: str, cdms_study: DataFrame, user_account: DataFrame, out_root: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until it has caught up, then return the verdicts."""
    run_until_caught_up(start(spark, template_path, cdms_study, user_account, out_root, max_files_per_trigger))
    return result(spark, out_root)
