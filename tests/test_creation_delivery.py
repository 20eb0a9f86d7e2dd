"""Deliveries in row order with stored answers, and creation of synced studies."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from trialbridge.functions.responses import body_expired
from trialbridge.plans import creation_delivery as P
from trialbridge.plans.study_create import ready_requests
from trialbridge.sinks import delivery, files

EXPIRED = '{"errors": ["x", {"type": "INVALID_SESSION_ID"}]}'
# Made-up answers by request body: rows of two runs, one of which loses its session.
ANSWERS = {"a": (200, "{}"), "b": (500, None), "c": (200, EXPIRED), "d": (200, "{}"), "e": (200, "{}"), "f": (200, "{} x")}


def answer(request: dict) -> dict:
    status, body = ANSWERS[request["body"]]
    return {"http_status": status, "response_body": body, "transport_error": None}


def test_runs_stop_at_expiry_and_resume(spark, scratch):
    rows = [(1, 9, "d"), (1, 0, "a"), (1, 5, "c"), (1, 2, "b"), (2, 1, "e"), (2, 3, "f")]
    requests = (spark.createDataFrame(rows, "run_id long, row_idx long, body string").repartition(4)
                .withColumn("request_id", delivery.request_id("run_id", "row_idx", "body")))
    store = os.path.join(scratch, "answers")
    first = delivery.deliver_pending_runs(spark, requests, answer, store).collect()
    assert sorted((r.run_id, r.row_idx, r.submitted) for r in first) == [
        (1, 0, True), (1, 2, False), (1, 5, False), (2, 1, True), (2, 3, True)]
    second = delivery.deliver_pending_runs(spark, requests, P.accept, store).where("delivery = 2").collect()
    assert sorted((r.run_id, r.row_idx) for r in second) == [(1, 2), (1, 5), (1, 9)]
    third = delivery.deliver_pending_runs(spark, requests, answer, store)
    assert third.where("delivery = 3").count() == 0
    assert third.where("submitted").select("request_id").distinct().count() == third.where("submitted").count() == 6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivery_log(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    log = P.study_create_delivery_log(spark, base)
    assert log.select("request_id", "delivery").distinct().count() == log.count()
    assert_same(log.drop("request_id"), base, P.STUDY_CREATE_DELIVERY_LOG_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_creation_from_sync(spark, scale, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = P.study_creation_from_sync(spark, base, out_root=scratch)
    assert_same(out, base, P.STUDY_CREATION_FROM_SYNC_SQL)
    assert files.read_ledger(spark, os.path.join(scratch, "ledger")).count() == out.where("reason is not null").count()


def test_created_studies_get_outcomes(spark, scratch):
    # Made-up sync rows: extract 1 loses its session at its second page, extract 2 has a row without a global id.
    rows = [(1, 2, 0, 12, "c", "g"), (1, 1, 7, 11, " a ", "g"), (1, 2, 1, 13, "d", "g"),
            (2, 1, 0, 11, "b", "g"), (2, 1, 1, 14, "e", None), (2, 1, 2, 15, "e", "g")]
    synced = spark.createDataFrame(rows, "extract_id long, page_no int, record_no int, id long, name__v string, global_id__sys string")
    synced = synced.selectExpr("*", "cast(null as string) external_id__v")
    target = spark.createDataFrame([("a",), ("b ",), ("d",)], "name__v string")

    def by_name(request: dict) -> dict:
        status, body = ANSWERS[request["study_master_name"]]
        return {"http_status": status, "response_body": body, "transport_error": None}

    out = P.create_synced_studies(spark, synced, target, by_name, scratch)
    assert {(r.extract_id, r.page_no, r.record_no): (r.id, r.study_master_name, r.outcome, r.error) for r in out.collect()} == {
        (1, 1, 7): (11, "a", "VERIFIED", None), (1, 2, 0): (12, "c", "HALTED", None), (1, 2, 1): (13, "d", "HALTED", None),
        (2, 1, 0): (11, "b", "VERIFIED", "HTTP 500"), (2, 1, 1): (14, "e", "MISSING_REQUIRED", None),
        (2, 1, 2): (15, "e", "CREATED_NOT_FOUND", None)}
    assert files.read_ledger(spark, os.path.join(scratch, "ledger")).count() == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rounds_until_verified(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    log = spark.read.parquet(os.path.join(base, "create_run_log.parquet"))
    answers = {(r.run_id, r.row_idx, r.attempt_no): r for r in
               spark.read.parquet(os.path.join(base, "create_attempt.parquet")).collect()}
    keys = sorted((r.run_id, r.row_idx) for r in ready_requests(log).collect())
    sent, verified = dict.fromkeys(keys, 0), {}
    for number in range(1, 4):
        stopped = set()
        for key in keys:
            if key in verified or key[0] in stopped:
                continue
            sent[key] += 1
            got = answers.get((*key, sent[key]))
            if got and body_expired(got.response_body):
                stopped.add(key[0])
            elif got and got.found:
                verified[key] = number
    want = {k: (sent[k], verified.get(k), "VERIFIED" if k in verified else "GIVEN_UP" if sent[k] else "NOT_SENT") for k in keys}
    got = P.create_retry_until_verified(spark, base, max_rounds=3).collect()
    assert {(r.run_id, r.row_idx): (r.attempts, r.verified_round, r.outcome) for r in got} == want
    assert len(got) == len(want)
