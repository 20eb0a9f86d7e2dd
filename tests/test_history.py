"""Jobs that look back, and the onboarding flow, on made-up rows and against their reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from trialbridge.operators.assignments import PERSON_COLUMNS
from trialbridge.operators.ordering import overall_position
from trialbridge.operators.readiness import study_readiness
from trialbridge.plans import onboarding
from trialbridge.sinks import delivery, files


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


def test_what_a_study_lacks(spark):
    # Made-up studies: one complete but for a site and an account, one unknown to the target, one without a name.
    latest = spark.createDataFrame([(1, "S1 ", "active__v"), (2, "S2", "active__v"), (3, None, "active__v"), (4, "S4", "closed__v")],
                                   "id long, name__v string, status__v string")
    study_site = spark.createDataFrame([(1, "001", "active__v"), (1, " 002", "active__v"), (1, "003", "closed__v"), (2, "001", "active__v"),
                                        (2, "001 ", "active__v"), (3, "7", "active__v")], "study_id long, name__v string, status__v string")
    site_sets = spark.createDataFrame([("S1", ["001"]), ("", ["7"])], "study string, sites array<string>")
    outcomes = spark.createDataFrame([("S1", "VERIFIED", 1, 0, day(2)), ("S1", "HALTED", 2, 0, day(1)), ("", "HALTED", 2, 1, day(1))],
                                     "study_master_name string, outcome string, run_id long, row_idx long, sent_at timestamp")
    lead, other = "CDMS Principal Investigator", "CDMS Clinical Research Coordinator"
    staff = spark.createDataFrame([(1, "a@x", lead), (1, " a@x", other), (1, "b@x", other), (2, "A@x", other), (2, " ", lead)],
                                  "study_id long, email__clin string, study_role string")
    keys = spark.createDataFrame([("CDMS", "a@x"), ("CTMS", "b@x")], "system string, user_key string")
    got = {tuple(r) for r in study_readiness(latest, study_site, site_sets, outcomes, staff, keys).collect()}
    assert got == {(1, "S1", True, 1, "VERIFIED", 1, 1), (2, "S2", False, 1, None, 0, 1), (3, "", False, 1, None, 0, 0)}


def test_overall_position(spark):
    rows = [(f"k{i % 50}", i) for i in range(2000)]
    got = overall_position(spark.createDataFrame(rows, "k string, i long").repartition(6), ["k", "i"]).collect()
    assert [(r.k, r.i) for r in sorted(got, key=lambda r: r.position)] == sorted(rows)
    assert sorted(r.position for r in got) == list(range(2000))


def test_onboarding_sends_whole_people(spark, small, scratch):
    out = onboarding.staff_onboarding(spark, small, delivery.accept_all, scratch, batch_size=7).collect()
    rejected = {r.user_key for r in out if r.error_code}
    assert all((r.batch_no is None) == (r.user_key in rejected) for r in out)
    sent = sorted((r.user_key.encode(), r.id, r.batch_no) for r in out if r.batch_no is not None)
    assert [b for _, _, b in sent] == [i // 7 for i in range(len(sent))]
    answers = spark.read.parquet(os.path.join(scratch, "responses"))
    assert answers.count() == -(-len(sent) // 7)
    assert files.read_csv(spark, os.path.join(scratch, "error_report")).count() == sum(r.error_code is not None for r in out)
