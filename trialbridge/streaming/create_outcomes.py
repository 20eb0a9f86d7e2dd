"""Creation outcomes reconciled as the run log lands.

A row's outcome depends on its whole run (an expired session at an earlier row
halts it, whatever order the rows land in) and on the target as it is in the
end. The stream therefore only gathers the log, one folder per micro-batch that
a replay overwrites; the outcomes are judged over all that has landed. When the
stream has caught up, failures without a ledger entry are appended to the ledger,
keyed by run and row, so each row gets at most one, also after a restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trialbridge.operators import creation
from trialbridge.session import exists, shared_dir
from trialbridge.streaming.common import checkpoint_dir, read_stream, run_until_caught_up

OUTCOME_COLUMNS = ["run_id", "row_idx", "study_master_name", "external_id", "outcome", "error", "reason"]
LOG_COLUMNS = ["run_id", "row_idx", *creation.REQUIRED_COLUMNS, "http_status", "response_body", "transport_error", "sent_at"]


def start(spark: SparkSession, log_path: str, out_root: str, max_files_per_trigger: int | None = None):
    """Start the stream over the run log; it gathers what has landed, then stops."""
    shared_dir(spark)
    log = read_stream(spark, log_path, spark.read.parquet(log_path).schema, max_files_per_trigger)

    def gather(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LOG_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_root, "log", f"batch_id={batch_id}"))

    return (log.writeStream.foreachBatch(gather).option("checkpointLocation", checkpoint_dir(out_root))
            .trigger(availableNow=True).start())


def result(spark: SparkSession, out_root: str, cdms_study: DataFrame) -> DataFrame:
    """One outcome per (run_id, row_idx) judged against ``cdms_study``; a row landed twice counts once."""
    path = os.path.join(out_root, "log")
    if not exists(spark, path):
        return spark.createDataFrame([], "run_id bigint, row_idx bigint, study_master_name string, external_id string, "
                                         "outcome string, error string, reason string")
    log = spark.read.parquet(path).dropDuplicates(["run_id", "row_idx"])
    return creation.reconcile(log, cdms_study).select(*OUTCOME_COLUMNS)


def append_ledger(spark: SparkSession, out_root: str, outcomes: DataFrame) -> None:
    """Appends the failures among ``outcomes`` whose row has no ledger entry yet."""
    path = os.path.join(out_root, "ledger")
    failed = outcomes.where("reason IS NOT NULL").select("run_id", "row_idx", "study_master_name", "external_id", "reason")
    if exists(spark, path):
        failed = failed.join(spark.read.parquet(path).select("run_id", "row_idx"), ["run_id", "row_idx"], "left_anti")
    failed.write.mode("append").parquet(path)


def ledger(spark: SparkSession, out_root: str) -> DataFrame:
    """The failure ledger: the first failure of each run's row, as it was when the stream had caught up."""
    return spark.read.parquet(os.path.join(out_root, "ledger"))


def run(spark: SparkSession, log_path: str, cdms_path: str, out_root: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until it has caught up, then judge the outcomes against the target as it is by then
    and add new failures to the ledger."""
    run_until_caught_up(start(spark, log_path, out_root, max_files_per_trigger))
    path = os.path.join(out_root, "outcomes")
    result(spark, out_root, spark.read.parquet(cdms_path)).write.mode("overwrite").parquet(path)
    outcomes = spark.read.parquet(path)
    append_ledger(spark, out_root, outcomes)
    return outcomes
