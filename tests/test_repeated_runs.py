"""Long and malformed site cells, and what a second run of a flow does."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from trialbridge.functions.nested import decode_name_list
from trialbridge.operators import directory
from trialbridge.operators.assignments import approx_distinct_staff_per_study, left_lookup
from trialbridge.plans import study_create, study_sync
from trialbridge.sinks import files, merge


def test_site_cells_of_any_length_and_shape(spark):
    # Made-up cells: one with 50,000 sites, then malformed ones.
    long = "{'data': [" + ", ".join(f"{{'name__v': '{i}', 'x': None}}" for i in range(50_000)) + "]}"
    cells = [long, "{'data': [None]}", "{'data': []} and more", "{'data': [{'name__v': 'None of these'}]}", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r.i: r.n for r in df.select("i", decode_name_list(F.col("c"))["data"]["name__v"].alias("n")).collect()}
    assert len(got[0]) == 50_000 and got[0][-1] == "49999"
    assert [got[i] for i in (1, 2, 3, 4)] == [None, None, ["None of these"], None]


def test_second_sync_writes_nothing(spark, small, scratch):
    assert study_sync.study_sync(spark, small, out_root=scratch).count() > 0
    stored = files.current_cursor(spark, os.path.join(scratch, "_cursor"), study_sync.FLOW, None)
    assert stored is not None
    assert study_sync.study_sync(spark, small, out_root=scratch).count() == 0


def test_rows_after_a_halt_have_no_ledger_entry(spark, scratch):
    # Made-up input: row 0 meets an expired session, rows 1 (without a name) and 2 come after it.
    rows = spark.createDataFrame([(1, 0, "A", "e", "g"), (1, 1, None, "e", "g"), (1, 2, "C", "e", "g")],
                                 "run_id long, row_idx long, name__v string, external_id__v string, global_id__sys string")

    def expired(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"request_id": batch["request_id"], "http_status": 200,
                             "response_body": '{"errors": [{"type": "INVALID_SESSION_ID"}]}',
                             "transport_error": None, "sent_at": dt.datetime(2025, 1, 1)})

    target = spark.createDataFrame([], "name__v string")
    out = study_create.create_studies(spark, rows, expired, lambda: target, scratch).collect()
    assert {r.row_idx: r.outcome for r in out if r.row_idx > 0} == {1: "HALTED", 2: "HALTED"}
    assert {r.study_master_name for r in files.read_ledger(spark, os.path.join(scratch, "ledger")).collect()} <= {"A"}


def test_newer_snapshot_of_an_account_counts(spark, scratch):
    schema = "system string, user_key string, id long, user_email__v string, status__v string, snapshot_at timestamp, accounts long"
    for day, status in ((1, "active"), (2, "inactive"), (2, "inactive")):
        new = spark.createDataFrame([("CDMS", "u", 1, "e", status, dt.datetime(2025, 1, day), 1)], schema)
        table = merge.merge(spark, scratch, new, directory.latest_account_snapshots)
    (row,) = directory.pick_current_account(table).collect()
    assert (row.status__v, row.accounts) == ("inactive", 1)


def test_null_keys_are_spread_over_the_join(spark):
    df = spark.createDataFrame([(1, 7), (2, None), (3, 8)], "id long, site long")
    dim = spark.createDataFrame([(7, "x")], "site long, name string")
    out = left_lookup(df, dim, "site")
    assert sorted(out.collect()) == [(1, 7, "x"), (2, None, None), (3, 8, None)]
    assert "none-" in out._jdf.queryExecution().optimizedPlan().toString()


def test_small_studies_are_counted_exactly(spark):
    rows = spark.range(1900).selectExpr("id % 100 as study_id", "concat(id, '@example.com') as email__clin")
    assert {r.people_estimate for r in approx_distinct_staff_per_study(rows).collect()} == {19.0}
