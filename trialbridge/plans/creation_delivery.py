"""Study creation with stored answers: repeated deliveries, and the flow from the study sync to outcomes.

Requests are sent run by run in row order; a run stops at its first expired
session. Every answer is stored before anything is judged or sent again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.responses import session_expired
from trialbridge.functions.text import clean
from trialbridge.operators import creation as C
from trialbridge.plans import sqltext as sql
from trialbridge.plans.study_create import ready_requests
from trialbridge.plans.study_sync import STUDY_SYNC_SQL, sync_run
from trialbridge.session import work_dir
from trialbridge.sinks import delivery, files
from trialbridge.sources import tables


def _answer() -> F.Column:
    return F.struct(*delivery.ANSWER_FIELDS)


def answer_as_recorded(request: dict) -> dict:
    """A sender for dry runs: the answer recorded with the request, or success if it has none."""
    return request["recorded"] or {"http_status": 200, "response_body": None, "transport_error": None}


def accept(request: dict) -> dict:
    """A sender for dry runs that answers every request with success."""
    return {"http_status": 200, "response_body": None, "transport_error": None}


def study_create_delivery_log(spark: SparkSession, base: str, first: delivery.RequestSender = answer_as_recorded,
                              second: delivery.RequestSender = accept, store: str | None = None) -> DataFrame:
    """All stored answers after two deliveries of the logged creation runs.

    The second delivery sends what the first left without a success. Without
    senders the first replays the logged answers and the second succeeds.
    """
    log = tables.read(spark, base, "create_run_log")
    requests = ready_requests(log).join(log.select("run_id", "row_idx", _answer().alias("recorded")), ["run_id", "row_idx"])
    store = store or os.path.join(work_dir(spark, "study_create"), "answers")
    delivery.deliver_pending_runs(spark, requests, first, store)
    return delivery.deliver_pending_runs(spark, requests, second, store)


def numbered_answers(answers: DataFrame) -> DataFrame:
    """Stored answers with ``attempt_no``: the how-manieth sending of its request each one answers."""
    sendings = Window.partitionBy("run_id", "row_idx").orderBy("delivery")
    return answers.withColumn("attempt_no", F.row_number().over(sendings))


def create_in_rounds(spark: SparkSession, requests: DataFrame, send_round: Callable[[DataFrame], tuple[DataFrame, delivery.RequestSender]],
                     found: Callable[[DataFrame], DataFrame], store: str, max_rounds: int) -> DataFrame:
    """Sends creation requests round after round until the target has every study, or ``max_rounds`` are over.

    A round sends the unverified requests of each run in row order; an expired session ends the run's round, and its
    later requests wait for the next. Which requests are due is read from the answers stored so far. ``send_round``
    gets them (with ``attempt_no``) and returns them with whatever the sender needs, and the sender. ``found`` gets all
    numbered answers and returns those after which the target had the study; an expired answer never counts.

    Returns per request how often it was sent, the round that verified it, and its outcome.
    """
    def verified(answers: DataFrame) -> DataFrame:
        valid = numbered_answers(answers).where(~session_expired(F.col("response_body")))
        return found(valid).groupBy("run_id", "row_idx").agg(F.min("delivery").alias("verified_round"))

    for number in range(1, max_rounds + 1):
        answers = delivery.answer_log(spark, store)
        sent = answers.groupBy("run_id", "row_idx").agg(F.count("*").alias("sent"))
        due = (requests.join(verified(answers), ["run_id", "row_idx"], "left_anti").join(sent, ["run_id", "row_idx"], "left")
               .withColumn("attempt_no", F.coalesce("sent", F.lit(0)) + 1).drop("sent"))
        if due.isEmpty():
            break
        due, send_one = send_round(due)
        delivery.deliver_runs(due, send_one, number).write.mode("append").parquet(store)
    answers = delivery.answer_log(spark, store)
    sent = answers.groupBy("run_id", "row_idx").agg(F.count("*").alias("sent"))
    outcome = (F.when(F.col("verified_round").isNotNull(), rules.VERIFIED).when(F.col("sent").isNull(), "NOT_SENT")
               .otherwise("GIVEN_UP"))
    return (requests.select("run_id", "row_idx").join(sent, ["run_id", "row_idx"], "left")
            .join(verified(answers), ["run_id", "row_idx"], "left")
            .select("run_id", "row_idx", F.coalesce("sent", F.lit(0)).cast("int").alias("attempts"),
                    F.col("verified_round").cast("int").alias("verified_round"), outcome.alias("outcome")))


def answer_of_attempt(request: dict) -> dict:
    """A sender for dry runs: the answer recorded for this attempt; without one the call fails."""
    return request["recorded"] or {"http_status": None, "response_body": None, "transport_error": "No answer"}


def create_retry_until_verified(spark: SparkSession, base: str, max_rounds: int = 5, store: str | None = None) -> DataFrame:
    """The logged creation runs sent again, round after round, against the answers recorded for each attempt."""
    attempts = tables.read(spark, base, "create_attempt")
    key = ["run_id", "row_idx", "attempt_no"]

    def send_round(due: DataFrame) -> tuple[DataFrame, delivery.RequestSender]:
        return due.join(attempts.select(*key, _answer().alias("recorded")), key, "left"), answer_of_attempt

    def found(answers: DataFrame) -> DataFrame:
        return answers.join(attempts.where("found").select(*key), key, "left_semi")

    store = store or os.path.join(work_dir(spark, "study_create"), "answers")
    return create_in_rounds(spark, ready_requests(tables.read(spark, base, "create_run_log")), send_round, found, store, max_rounds)


def latest_answers(run_log: DataFrame) -> DataFrame:
    """``name`` and the latest logged answer to a request for it, as ``recorded``."""
    answered = run_log.where(F.col("http_status").isNotNull() | F.col("transport_error").isNotNull())
    return answered.groupBy(clean("name__v").alias("name")).agg(
        F.max_by(_answer(), F.struct("sent_at", "run_id", "row_idx")).alias("recorded"))


def create_synced_studies(spark: SparkSession, synced: DataFrame, target: DataFrame, send_one: delivery.RequestSender,
                          out_root: str, recorded: DataFrame | None = None,
                          organization: str = rules.DEFAULT_ORGANIZATION) -> DataFrame:
    """Creates the studies that a sync wrote, and tells what became of each row.

    ``synced`` holds study-sync rows; each extract is one run, in page and
    record order. Sendable rows are sent with ``send_one`` and every answer is
    stored below ``out_root`` before outcomes are judged against the ``target``
    snapshot. Rows with a reason go to the failure ledger there. ``recorded``
    (see ``latest_answers``) is handed to the sender with each request.
    """
    # Page and record number in one integer that keeps their order.
    runs = synced.select("*", F.col("extract_id").alias("run_id"),
                         (F.shiftleft(F.col("page_no").cast("long"), 32) + F.col("record_no")).alias("row_idx"))
    requests = ready_requests(runs, organization)
    if recorded is not None:
        requests = requests.join(recorded.withColumnRenamed("name", "study_master_name"), "study_master_name", "left")
    answers = delivery.deliver_pending_runs(spark, requests, send_one, os.path.join(out_root, "answers"))
    last = answers.groupBy("run_id", "row_idx").agg(F.max_by(_answer(), "delivery").alias("answer"), F.lit(None).cast("timestamp").alias("sent_at"))
    judged = C.reconcile(runs.join(last, ["run_id", "row_idx"], "left").select(
        *runs.columns, "answer.*", "sent_at"), target)
    path = os.path.join(out_root, "outcomes")
    (runs.select("run_id", "row_idx", "extract_id", "page_no", "record_no", "id").join(judged, ["run_id", "row_idx"])
     .write.parquet(path))
    outcomes = spark.read.parquet(path)
    files.append_ledger(C.ledger_rows(outcomes), os.path.join(out_root, "ledger"))
    return outcomes.select("extract_id", "page_no", "record_no", "id", "study_master_name", "outcome", "error", "reason")


def study_creation_from_sync(spark: SparkSession, base: str, send_one: delivery.RequestSender = answer_as_recorded,
                             out_root: str | None = None) -> DataFrame:
    """The studies found by a full sync, sent for creation and checked against the target.

    Without a sender each request is answered like the latest logged one for a study of that name.
    """
    out_root = out_root or work_dir(spark, "study_creation")
    synced = sync_run(spark, tables.pages(spark, base), os.path.join(out_root, "sync"), rules.DEFAULT_CURSOR)
    recorded = latest_answers(tables.read(spark, base, "create_run_log"))
    return create_synced_studies(spark, synced, tables.read(spark, base, "cdms_study"), send_one, out_root, recorded)


# Reference SQL (DuckDB).
_EXPIRED = ("coalesce(CASE WHEN json_valid({b}) THEN json_type({b}) = 'OBJECT' AND "
            "list_contains(json_extract_string({b}, '$.errors[*].type'), 'INVALID_SESSION_ID') END, false)")
STUDY_CREATE_DELIVERY_LOG_SQL = f"""
WITH ready AS (SELECT run_id, row_idx, http_status, response_body, transport_error,
                      {_EXPIRED.replace('{b}', 'response_body')} AS expired FROM create_run_log
               WHERE {sql.clean('name__v')} <> '' AND {sql.clean('global_id__sys')} <> ''),
halts AS (SELECT run_id, min(row_idx) FILTER (WHERE expired) AS h FROM ready GROUP BY run_id),
first AS (SELECT r.*, http_status IS NOT DISTINCT FROM 200 AND transport_error IS NULL AND NOT expired AS submitted
          FROM ready r JOIN halts USING (run_id) WHERE h IS NULL OR row_idx <= h)
SELECT run_id, row_idx, 1 AS delivery, http_status, response_body, transport_error, submitted FROM first
UNION ALL SELECT run_id, row_idx, 2, 200, NULL, NULL, true FROM ready
WHERE (run_id, row_idx) NOT IN (SELECT (run_id, row_idx) FROM first WHERE submitted)"""
STUDY_CREATION_FROM_SYNC_SQL = f"""
WITH synced AS ({STUDY_SYNC_SQL}),
answers AS (
    SELECT {sql.clean('name__v')} AS name, http_status, response_body, transport_error FROM create_run_log
    WHERE http_status IS NOT NULL OR transport_error IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {sql.clean('name__v')} ORDER BY sent_at DESC, run_id DESC, row_idx DESC) = 1),
rows_ AS (SELECT extract_id, page_no, record_no, id, {sql.clean('name__v')} AS name, {sql.clean('global_id__sys')} AS gid FROM synced),
sent AS (SELECT r.*, CASE WHEN a.name IS NULL THEN 200 ELSE http_status END AS status, transport_error AS failure,
                name <> '' AND gid <> '' AND {_EXPIRED.replace('{b}', 'response_body')} AS expired
         FROM rows_ r LEFT JOIN answers a USING (name)),
halted AS (SELECT *, coalesce(bool_or(expired) OVER (PARTITION BY extract_id ORDER BY page_no, record_no), false) AS halted FROM sent),
judged AS (SELECT *, CASE WHEN halted THEN 'HALTED' WHEN name = '' OR gid = '' THEN 'MISSING_REQUIRED'
                  WHEN name IN (SELECT {sql.clean('name__v')} FROM cdms_study) THEN 'VERIFIED'
                  WHEN status = 200 AND failure IS NULL THEN 'CREATED_NOT_FOUND' ELSE 'CREATE_FAILED' END AS outcome FROM halted)
SELECT extract_id, page_no, record_no, id, name AS study_master_name, outcome,
       CASE WHEN outcome IN ('HALTED', 'MISSING_REQUIRED') OR status = 200 THEN NULL
            WHEN failure IS NOT NULL THEN failure ELSE 'HTTP ' || status END AS error,
       CASE outcome WHEN 'MISSING_REQUIRED' THEN 'Missing name or external_id'
                    WHEN 'CREATED_NOT_FOUND' THEN 'Created but not found'
                    WHEN 'CREATE_FAILED' THEN 'Creation request failed' END AS reason
FROM judged"""
