"""Study-creation jobs against their reference SQL, plus delivery and retry behaviour."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from tests.oracle import assert_same, duck
from trialbridge.plans import study_create as P
from trialbridge.sinks import files

CASES = [
    ("classify_responses", P.CLASSIFY_RESPONSES_SQL),
    ("study_create_reconcile", P.STUDY_CREATE_RECONCILE_SQL),
    ("ledger_summary", P.LEDGER_SUMMARY_SQL),
    ("halt_on_expiry", P.HALT_ON_EXPIRY_SQL),
    ("required_value_split", P.REQUIRED_VALUE_SPLIT_SQL),
    ("verify_created", P.VERIFY_CREATED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(P, name)(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_requests_bodies_and_ledger(spark, scale, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ledger = os.path.join(scratch, "ledger")
    got = P.study_create_requests(spark, base, ledger_path=ledger)
    want = duck(base, P.STUDY_CREATE_REQUESTS_SQL)
    g = {(r.run_id, r.row_idx): r for r in got.collect()}
    assert len(g) == len(want)
    for w in want.itertuples():
        r = g[(w.run_id, w.row_idx)]
        assert (r.study_master_name, r.external_id, r.status, r.reason) == (
            w.study_master_name, w.external_id, w.status, None if pd.isna(w.reason) else w.reason)
        assert (r.body is None) == pd.isna(w.body)
        if r.body is not None:
            assert json.loads(r.body) == json.loads(w.body)
    missing = sum(1 for r in g.values() if r.status == "MISSING_REQUIRED")
    assert files.read_ledger(spark, ledger).count() == missing
    P.study_create_requests(spark, base, ledger_path=ledger)
    assert files.read_ledger(spark, ledger).count() == 2 * missing


def test_requests_stop_without_required_column(spark, scratch):
    # A made-up input row lacking the external id column.
    df = spark.createDataFrame([(1, 0, "A", "G")], "run_id long, row_idx long, name__v string, global_id__sys string")
    from trialbridge.operators import creation
    with pytest.raises(ValueError, match="external_id__v"):
        creation.study_create_requests(df)


def test_reconcile_ledger_skips_halted_rows(spark, small, scratch):
    ledger = os.path.join(scratch, "ledger")
    out = P.study_create_reconcile(spark, small, ledger_path=ledger).collect()
    with_reason = [r for r in out if r.reason is not None]
    assert all(r.outcome != "HALTED" for r in with_reason)
    assert files.read_ledger(spark, ledger).count() == len(with_reason)


def test_delivery_replays_and_skips_recorded_successes(spark, small, scratch):
    store = os.path.join(scratch, "responses")
    first = P.study_create_delivery(spark, small, store=store).collect()
    ready = P.ready_requests(P._log(spark, small)).count()
    assert len(first) == ready
    assert len({r.request_id for r in first}) == ready
    second = P.study_create_delivery(spark, small, store=store).collect()
    successes = sum(1 for r in first if r.submitted)
    # Only requests without a recorded success are sent again.
    assert len(second) == len(first) + ready - successes
    assert spark.read.parquet(store).count() == len(second)


def test_retry_stops_once_target_holds_the_study(spark):
    # Made-up requests and a target that gains study B after the first round.
    requests = spark.createDataFrame([("A", "r1", "{}"), ("B", "r2", "{}"), ("C", "r3", "{}")],
                                     "study_master_name string, request_id string, body string")
    calls = {"n": 0}

    def target_names():
        calls["n"] += 1
        names = ["A"] if calls["n"] == 1 else ["A", "B"]
        return spark.createDataFrame([(n,) for n in names], "name string")

    def fail_all(batch):
        return pd.DataFrame({"request_id": batch["request_id"], "http_status": 500, "response_body": None,
                             "transport_error": None, "sent_at": pd.Timestamp("2025-01-01")}).astype(
            {"http_status": "int32"})

    out = {r.study_master_name: r for r in P.retry_until_verified(spark, requests, fail_all, target_names, 3).collect()}
    assert (out["A"].rounds, out["A"].outcome) == (0, "VERIFIED")
    assert (out["B"].rounds, out["B"].outcome) == (1, "VERIFIED")
    assert (out["C"].rounds, out["C"].outcome, out["C"].last_result) == (3, "NOT_VERIFIED", "HTTP 500")
