"""Partition-parallel delivery of request bodies to a remote system.

Requests are sent from the executors, never from the driver: each Spark task
hands a batch of requests (a pandas DataFrame) to the caller's ``send``
function and yields one response row per request. A retried task or a second
action sends again, so delivery is at-least-once: every request carries a
stable id, responses are written once per run, and a rerun skips requests
whose success is already recorded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialbridge import rules
from trialbridge.functions.responses import body_expired, response_result
from trialbridge.session import exists

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response_body", T.StringType()),
    T.StructField("transport_error", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

# send(requests) -> responses. ``requests`` holds request_id, body and any
# extra columns the caller passed; the result must hold the RESPONSE_SCHEMA
# columns, one row per request.
Sender = Callable[[pd.DataFrame], pd.DataFrame]


def accept_all(batch: pd.DataFrame) -> pd.DataFrame:
    """A sender for dry runs that answers every request with success."""
    return pd.DataFrame({"request_id": batch["request_id"], "http_status": 200, "response_body": None,
                         "transport_error": None, "sent_at": pd.Timestamp.now()}).astype({"http_status": "int32"})


def request_id(*cols: str) -> F.Column:
    """A stable id of a request: a hash of what identifies it."""
    return F.sha2(F.concat_ws("\x1f", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]), 256)


def deliver(requests: DataFrame, send: Sender, partitions: int | None = None) -> DataFrame:
    """Send every request (columns request_id, body, ...) and return the responses.

    ``partitions`` bounds how many tasks send at once (the remote system's
    concurrency limit); by default the input partitioning is kept.
    """
    if partitions:
        requests = requests.repartition(partitions, "request_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                out = send(batch)
                yield out[[f.name for f in RESPONSE_SCHEMA.fields]]

    return requests.mapInPandas(run, RESPONSE_SCHEMA)


def deliver_once(spark: SparkSession, requests: DataFrame, send: Sender, store: str,
                 partitions: int | None = None) -> DataFrame:
    """Deliver the requests that have no recorded success in ``store`` and append
    their responses there; returns every stored response of these requests."""
    pending = requests
    if exists(spark, store):
        done = spark.read.schema(RESPONSE_SCHEMA).parquet(store)
        ok = done.where(response_result(F.col("http_status"), F.col("response_body"), F.col("transport_error"))
                        == rules.SUCCESS).select("request_id")
        pending = requests.join(ok, "request_id", "left_anti")
    deliver(pending, send, partitions).write.mode("append").parquet(store)
    stored = spark.read.schema(RESPONSE_SCHEMA).parquet(store)
    return stored.join(requests.select("request_id"), "request_id", "left_semi")


# send_one(request) -> answer, both as dicts: ``request`` holds the request's
# columns, the answer http_status, response_body and transport_error.
RequestSender = Callable[[dict], dict]

ANSWER_FIELDS = ("http_status", "response_body", "transport_error")
ANSWER_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("delivery", T.IntegerType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response_body", T.StringType()),
    T.StructField("transport_error", T.StringType()),
    T.StructField("submitted", T.BooleanType()),
])


def deliver_runs(requests: DataFrame, send_one: RequestSender, delivery: int = 1, partitions: int | None = None) -> DataFrame:
    """Send the requests (run_id, row_idx, request_id, body, ...) of each run in row order.

    A run stops after its first answer that reports an expired session: its
    later requests are not sent and have no answer. Runs are sent side by side,
    at most ``partitions`` at once (by default the session's shuffle
    partitions); the requests of one run pass through a single task, one after
    another, without being held in memory.
    """
    partitions = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = requests.repartition(partitions, "run_id").sortWithinPartitions("run_id", "row_idx")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stopped = None
        for batch in batches:
            answers = []
            for request in batch.to_pylist():
                if request["run_id"] == stopped:
                    continue
                answer = {f: v for f, v in send_one(request).items() if f in ANSWER_FIELDS}
                expired = body_expired(answer["response_body"])
                if expired:
                    stopped = request["run_id"]
                submitted = answer["http_status"] == 200 and answer["transport_error"] is None and not expired
                answers.append({"run_id": request["run_id"], "row_idx": request["row_idx"], "delivery": delivery,
                                "request_id": request["request_id"], "submitted": submitted, **answer})
            yield pa.RecordBatch.from_pylist(answers, answer_schema)

    answer_schema = pa.schema([("run_id", pa.int64()), ("row_idx", pa.int64()), ("delivery", pa.int32()),
                               ("request_id", pa.string()), ("http_status", pa.int32()), ("response_body", pa.string()),
                               ("transport_error", pa.string()), ("submitted", pa.bool_())])
    return in_order.mapInArrow(run, ANSWER_LOG_SCHEMA)


def answer_log(spark: SparkSession, store: str) -> DataFrame:
    """All answers stored by ``deliver_pending_runs`` (none yet: an empty table)."""
    if not exists(spark, store):
        return spark.createDataFrame([], ANSWER_LOG_SCHEMA)
    return spark.read.schema(ANSWER_LOG_SCHEMA).parquet(store)


def deliver_pending_runs(spark: SparkSession, requests: DataFrame, send_one: RequestSender, store: str,
                         partitions: int | None = None) -> DataFrame:
    """The next delivery of ``requests``: those without a recorded success, also if they were never sent.

    What is pending is read from the answers stored so far; the new answers are
    appended to them with the number of this delivery. Returns all stored answers.
    """
    stored = answer_log(spark, store)
    last = stored.agg(F.max("delivery")).first()[0] or 0
    pending = requests.join(stored.where("submitted").select("request_id"), "request_id", "left_anti")
    deliver_runs(pending, send_one, last + 1, partitions).write.mode("append").parquet(store)
    return answer_log(spark, store)
