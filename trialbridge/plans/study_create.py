"""Study creation jobs over the creation-run log and the target snapshot.

Each public function ``name(spark, base)`` reads the landed tables of the
folder ``base`` and returns one result DataFrame. Jobs with side effects
(ledger appends, delivery) write below the session's shared folder unless a
path is given.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.responses import response_result
from trialbridge.operators import creation as C
from trialbridge.operators.ordering import first_k_per_group
from trialbridge.plans import sqltext as sql
from trialbridge.session import shared_dir, stored, work_dir
from trialbridge.sinks import delivery, files
from trialbridge.sources import tables


def _log(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "create_run_log")


def _target(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "cdms_study")


def study_create_requests(spark: SparkSession, base: str, organization: str = rules.DEFAULT_ORGANIZATION,
                          ledger_path: str | None = None) -> DataFrame:
    """Screen creation input rows into READY requests with a body, or
    MISSING_REQUIRED rows appended to the failure ledger."""
    folder = work_dir(spark, "study_create")
    requests = stored(C.study_create_requests(_log(spark, base), organization), os.path.join(folder, "requests"))
    ledger_path = ledger_path or os.path.join(folder, "ledger")
    files.append_ledger(requests.where(F.col("status") == rules.MISSING_REQUIRED), ledger_path)
    return requests


def classify_responses(spark: SparkSession, base: str) -> DataFrame:
    """Each logged create-call response classified."""
    return C.classify_responses(_log(spark, base))


def _outcomes(spark: SparkSession, base: str) -> DataFrame:
    return C.reconcile(_log(spark, base), _target(spark, base))


def study_create_reconcile(spark: SparkSession, base: str, ledger_path: str | None = None) -> DataFrame:
    """Outcome of every creation input row; rows with a reason go to the failure ledger."""
    folder = work_dir(spark, "study_create")
    outcomes = stored(_outcomes(spark, base), os.path.join(folder, "outcomes"))
    ledger_path = ledger_path or os.path.join(folder, "ledger")
    files.append_ledger(C.ledger_rows(outcomes), ledger_path)
    return outcomes.drop("sent_at")


def halt_on_expiry(spark: SparkSession, base: str) -> DataFrame:
    """Per run: where a session expiry stopped processing and how many rows it cut off."""
    return C.halt_on_expiry(_log(spark, base))


def ledger_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run and outcome: rows and the time span they were sent in."""
    return C.ledger_summary(_outcomes(spark, base))


def required_value_split(spark: SparkSession, base: str) -> DataFrame:
    """Per run: rows with and without the required values."""
    return C.required_value_split(_log(spark, base))


def verify_created(spark: SparkSession, base: str) -> DataFrame:
    """Per submitted study name: whether the target now holds it."""
    return C.verify_created(_log(spark, base), _target(spark, base))


def replay_recorded(batch: pd.DataFrame) -> pd.DataFrame:
    """A sender that answers each request with the response recorded for it.

    Used to re-run delivery against the responses the target gave when the log
    was written (a dry run without network access).
    """
    return pd.DataFrame({
        "request_id": batch["request_id"],
        "http_status": batch["recorded_status"],
        "response_body": batch["recorded_body"],
        "transport_error": batch["recorded_error"],
        "sent_at": batch["recorded_sent_at"],
    })


def ready_requests(run_log: DataFrame, organization: str = rules.DEFAULT_ORGANIZATION) -> DataFrame:
    """READY requests with their stable request id."""
    return (C.study_create_requests(run_log, organization).where(F.col("status") == rules.READY)
            .withColumn("request_id", delivery.request_id("run_id", "row_idx", "body")))


def study_create_delivery(spark: SparkSession, base: str, send: delivery.Sender = replay_recorded,
                          store: str | None = None, partitions: int | None = None) -> DataFrame:
    """Send every READY request from the executors and store each response under
    the request's stable id. Without a ``send`` function the recorded responses
    are replayed."""
    log = _log(spark, base)
    recorded = log.select("run_id", "row_idx", F.col("http_status").alias("recorded_status"),
                          F.col("response_body").alias("recorded_body"),
                          F.col("transport_error").alias("recorded_error"),
                          F.col("sent_at").alias("recorded_sent_at"))
    requests = ready_requests(log).join(recorded, ["run_id", "row_idx"], "left")
    store = store or os.path.join(work_dir(spark, "study_create"), "responses")
    responses = delivery.deliver_once(spark, requests, send, store, partitions)
    result = response_result(F.col("http_status"), F.col("response_body"), F.col("transport_error"))
    return (requests.select("request_id", "run_id", "row_idx", "study_master_name", "body")
            .join(responses, "request_id")
            .select("request_id", "run_id", "row_idx", "study_master_name", "body", "http_status",
                    "response_body", "transport_error", "sent_at", result.alias("result"),
                    (result == rules.SUCCESS).alias("submitted")))


def retry_until_verified(spark: SparkSession, requests: DataFrame, send: delivery.Sender, target_names,
                         max_rounds: int = 3, partitions: int | None = None) -> DataFrame:
    """Resend creation requests for studies not yet verified, round by round.

    ``requests`` holds one row per study (study_master_name, request_id, body,
    ...); ``target_names()`` returns the names the target holds at the time of
    the call (column ``name``). Studies the target already holds are never
    sent. Each round sends the pending studies from the executors, records the
    result, then checks the target again; it stops when none is pending or
    after ``max_rounds``. Each round's state is checkpointed in the shared
    folder, which keeps the plan short and survives executor loss.
    """
    shared_dir(spark)

    def check(state: DataFrame) -> DataFrame:
        names = (target_names().select(F.col("name").alias("study_master_name")).distinct()
                 .withColumn("_found", F.lit(True)))
        return (state.join(names, "study_master_name", "left")
                .withColumn("verified", F.col("verified") | F.coalesce("_found", F.lit(False))).drop("_found"))

    state = check(requests.withColumn("verified", F.lit(False)).withColumn("rounds", F.lit(0))
                  .withColumn("last_result", F.lit(None).cast("string")).withColumn("round", F.lit(0))).checkpoint()
    for r in range(1, max_rounds + 1):
        pending = state.where(~F.col("verified")).withColumn("round", F.lit(r))
        if pending.isEmpty():
            break
        sent = delivery.deliver(pending, send, partitions)
        results = sent.select("request_id", response_result(F.col("http_status"), F.col("response_body"),
                                                            F.col("transport_error")).alias("result"))
        updated = (pending.drop("last_result").join(results, "request_id", "left")
                   .withColumn("rounds", F.col("rounds") + 1)
                   .withColumn("last_result", F.coalesce("result", F.lit("NO_RESPONSE"))).drop("result"))
        state = check(state.where(F.col("verified")).unionByName(updated)).checkpoint()
    return state.select("study_master_name", "rounds", "verified", "last_result",
                        F.when(F.col("verified"), F.lit(rules.VERIFIED)).otherwise(F.lit("NOT_VERIFIED"))
                        .alias("outcome"))


# Reference SQL (DuckDB).
_CLEAN_LOG = (f"log AS (SELECT *, {sql.clean('name__v')} AS name, {sql.clean('external_id__v')} AS ext, "
              f"{sql.clean('global_id__sys')} AS gid FROM create_run_log)")
_EXPIRED = ("coalesce(CASE WHEN json_valid(response_body) THEN json_type(response_body) = 'OBJECT' AND "
            "list_contains(json_extract_string(response_body, '$.errors[*].type'), 'INVALID_SESSION_ID') END, false)")
CLASSIFY_RESPONSES_SQL = f"""
SELECT run_id, row_idx, result, result = 'SUCCESS' AS submitted FROM (
    SELECT run_id, row_idx, CASE WHEN {_EXPIRED} THEN 'SESSION_EXPIRED' WHEN transport_error IS NOT NULL
        THEN transport_error WHEN http_status = 200 THEN 'SUCCESS' ELSE 'HTTP ' || http_status END AS result
    FROM create_run_log WHERE http_status IS NOT NULL OR transport_error IS NOT NULL)"""
OUTCOMES_SQL = f"""
{_CLEAN_LOG},
halts AS (SELECT run_id, min(row_idx) FILTER (WHERE name <> '' AND gid <> '' AND {_EXPIRED}) AS h
          FROM log GROUP BY run_id),
names AS (SELECT DISTINCT {sql.clean('name__v')} AS n FROM cdms_study),
o AS (SELECT l.*, h.h,
        CASE WHEN h.h IS NOT NULL AND l.row_idx >= h.h THEN 'HALTED'
             WHEN name = '' OR gid = '' THEN 'MISSING_REQUIRED'
             WHEN name IN (SELECT n FROM names) THEN 'VERIFIED'
             WHEN http_status = 200 AND transport_error IS NULL THEN 'CREATED_NOT_FOUND'
             ELSE 'CREATE_FAILED' END AS outcome
      FROM log l JOIN halts h USING (run_id)),
outcomes AS (
    SELECT run_id, row_idx, name AS study_master_name, ext AS external_id, outcome,
           CASE WHEN outcome IN ('HALTED', 'MISSING_REQUIRED') OR http_status = 200 THEN NULL
                WHEN transport_error IS NOT NULL THEN transport_error ELSE 'HTTP ' || http_status END AS error,
           CASE outcome WHEN 'MISSING_REQUIRED' THEN 'Missing name or external_id'
                        WHEN 'CREATED_NOT_FOUND' THEN 'Created but not found'
                        WHEN 'CREATE_FAILED' THEN 'Creation request failed' END AS reason, sent_at, h
    FROM o)"""
STUDY_CREATE_RECONCILE_SQL = (f"WITH {OUTCOMES_SQL} SELECT run_id, row_idx, study_master_name, external_id, outcome, "
                              "error, reason FROM outcomes")
LEDGER_SUMMARY_SQL = (f"WITH {OUTCOMES_SQL} SELECT run_id, outcome, count(*) AS rows, min(sent_at) AS first_sent_at, "
                      "max(sent_at) AS last_sent_at FROM outcomes GROUP BY run_id, outcome")
HALT_ON_EXPIRY_SQL = (f"WITH {OUTCOMES_SQL} SELECT run_id, any_value(h) AS halt_row_idx, count(*) AS rows_total, "
                      "count(*) FILTER (WHERE h IS NOT NULL AND row_idx >= h) AS rows_halted FROM outcomes "
                      "GROUP BY run_id")
REQUIRED_VALUE_SPLIT_SQL = f"""WITH {_CLEAN_LOG}
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE name = '') AS missing_name,
       count(*) FILTER (WHERE gid = '') AS missing_global_id, count(*) FILTER (WHERE name = '' OR gid = '') AS missing_required,
       count(*) FILTER (WHERE name <> '' AND gid <> '' AND ext = '') AS blank_external_id
FROM log GROUP BY run_id"""
VERIFY_CREATED_SQL = f"""WITH {_CLEAN_LOG}, names AS (SELECT DISTINCT {sql.clean('name__v')} AS n FROM cdms_study)
SELECT name, name IN (SELECT n FROM names) AS found, count(*) AS submissions FROM log WHERE name <> '' GROUP BY name"""
STUDY_CREATE_REQUESTS_SQL = f"""WITH {_CLEAN_LOG}
SELECT run_id, row_idx, name AS study_master_name, ext AS external_id,
       CASE WHEN name = '' OR gid = '' THEN 'MISSING_REQUIRED' ELSE 'READY' END AS status,
       CASE WHEN name = '' OR gid = '' THEN NULL ELSE
            to_json({{'study_master_name': name, 'organization_name': '{rules.DEFAULT_ORGANIZATION}',
                      'external_id': ext}})::VARCHAR END AS body,
       CASE WHEN name = '' OR gid = '' THEN 'Missing name or external_id' END AS reason
FROM log"""


def create_studies(spark: SparkSession, run_input: DataFrame, send: delivery.Sender, target_snapshot, out_root: str,
                   organization: str = rules.DEFAULT_ORGANIZATION, partitions: int | None = None) -> DataFrame:
    """The whole creation flow for one input table of (run_id, row_idx, name__v,
    external_id__v, global_id__sys).

    Screens the rows, delivers
    the READY requests from the executors with ``send`` (responses stored under
    ``out_root/responses``, successes never resent), then reconciles every row
    against ``target_snapshot()`` (a DataFrame of the target's studies, read
    after delivery) and appends the failures to ``out_root/ledger``. Rows that a
    session expiry cut off are no failures, whether or not they lack a value.
    """
    ledger = os.path.join(out_root, "ledger")
    requests = C.study_create_requests(run_input, organization)
    ready = (requests.where(F.col("status") == rules.READY)
             .withColumn("request_id", delivery.request_id("run_id", "row_idx", "body")))
    responses = delivery.deliver_once(spark, ready, send, os.path.join(out_root, "responses"), partitions)
    latest = (responses.groupBy("request_id")
              .agg(F.max_by(F.struct("http_status", "response_body", "transport_error", "sent_at"), "sent_at")
                   .alias("r")).select("request_id", "r.*"))
    logged = (run_input.select("run_id", "row_idx", "name__v", "external_id__v", "global_id__sys")
              .join(ready.select("run_id", "row_idx", "request_id"), ["run_id", "row_idx"], "left")
              .join(latest, "request_id", "left").drop("request_id"))
    outcomes = C.reconcile(logged, target_snapshot()).drop("sent_at").checkpoint()
    files.append_ledger(C.ledger_rows(outcomes), ledger)
    return outcomes
