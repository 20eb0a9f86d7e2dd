"""End-to-end creation and import flows with a plain function standing in for
the remote system (no network)."""

from __future__ import annotations

import json
import os

import pandas as pd

from trialbridge import rules
from trialbridge.plans import study_create, user_import
from trialbridge.sinks import files


def accept_all(batch: pd.DataFrame) -> pd.DataFrame:
    """Answers every request with success (made up for the test)."""
    return pd.DataFrame({"request_id": batch["request_id"], "http_status": 200,
                         "response_body": '{"responseStatus": "SUCCESS"}', "transport_error": None,
                         "sent_at": pd.Timestamp("2025-01-01")}).astype({"http_status": "int32"})


def test_create_studies_flow(spark, small, scratch):
    log = spark.read.parquet(os.path.join(small, "create_run_log.parquet"))
    run_input = log.select("run_id", "row_idx", "name__v", "external_id__v", "global_id__sys")
    snapshot = spark.read.parquet(os.path.join(small, "cdms_study.parquet"))
    out = study_create.create_studies(spark, run_input, accept_all, lambda: snapshot, scratch).collect()
    assert len(out) == run_input.count()
    outcomes = {r.outcome for r in out}
    assert outcomes <= {rules.VERIFIED, rules.CREATED_NOT_FOUND, rules.MISSING_REQUIRED}
    ledger = files.read_ledger(spark, os.path.join(scratch, "ledger")).collect()
    assert len(ledger) == sum(1 for r in out if r.reason is not None)
    # A second run sends nothing new: every request already has a recorded success.
    study_create.create_studies(spark, run_input, accept_all, lambda: snapshot, scratch)
    ready = sum(1 for r in out if r.outcome != rules.MISSING_REQUIRED)
    assert spark.read.parquet(os.path.join(scratch, "responses")).count() == ready


def test_import_users_flow(spark, small, scratch):
    out = user_import.import_users(spark, small, accept_all, scratch, batch_size=50).collect()
    released = user_import.user_import_release(spark, small, batch_size=50).collect()
    assert sorted((r.source_file, r.batch_no) for r in out) == sorted((r.source_file, r.batch_no) for r in released)
    assert all(r.http_status == 200 for r in out)
    withheld = spark.read.parquet(os.path.join(scratch, "withheld")).collect()
    assert {w.source_file for w in withheld}.isdisjoint({r.source_file for r in out})
    assert all(json.loads(p.payload)["users"] for p in released)


def test_import_of_csv_files(spark, scratch):
    # Made-up files: one clean with its columns in another order, one with an unknown site, and their lookups.
    texts = {"in/a.csv": "Study,User Name,Site Access\n" + "".join(f"S1,u{i}@x.org,001\n" for i in range(5)),
             "in/b.csv": "User Name,Study,Site Access\nnew@x.org,S1,001\nnew@x.org,S1,\"001, 9\"\n",
             "studies.csv": "sites__vr,name__v\n{'data': []},S1\n{'data': [{'name__v': '001'}]}, S1 \n",
             "cdms.csv": "user_name__v,user_email__v\nold@x.org,\n", "ctms.csv": "user_email__v,user_name__v\n,\n"}
    os.makedirs(os.path.join(scratch, "in"))
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(text)

    def run() -> dict:
        rows = user_import.import_user_files(
            spark, os.path.join(scratch, "in"), os.path.join(scratch, "studies.csv"),
            {s: os.path.join(scratch, f"{s.lower()}.csv") for s in rules.SYSTEMS}, accept_all, os.path.join(scratch, "out"),
            batch_size=2).collect()
        return {(os.path.basename(r.source_file), r.position): (r.error_code, list(r.missing_sites), r.batch_no) for r in rows}

    expected = {("a.csv", i): (None, [], i // 2) for i in range(5)}
    expected |= {("b.csv", 0): (None, [], None), ("b.csv", 1): ("UNKNOWN_SITE", [" 9"], None)}
    assert run() == expected
    assert run() == expected
    assert spark.read.parquet(os.path.join(scratch, "out", "responses")).count() == 3
    report = files.read_csv(spark, os.path.join(scratch, "out", "error_report")).collect()
    assert [r.message for r in report] == ["Row 3: Site(s) [' 9'] do not exist for study 'S1' and user 'new@x.org'."]
