"""Staffing jobs against their reference SQL and on made-up rows with known results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from trialbridge.operators.ordering import previous_in_order
from trialbridge.operators.studies import field_changes
from trialbridge.sources.pages import STUDY_RECORD


def test_field_changes(spark):
    # Made-up records of one study: a name that gains a space, a flag that is unset, an organisation renamed.
    def record(page, day, **values):
        names = values.pop("orgs", ["X"])
        full = {f.name: None for f in STUDY_RECORD} | {"id": 5, "modified_date__v": day and dt.datetime(2025, 1, day)} | values
        full["organization_names"] = {"data": [{"organization__vr.name__v": n} for n in names]}
        return (1, page, 0, *full.values())

    schema = "extract_id long, page_no int, record_no int, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in STUDY_RECORD).replace("organization__vr.name__v", "`organization__vr.name__v`")
    rows = [record(4, 3, name__v="A ", orgs=[None, "Y"]), record(2, None, name__v="A", connect_to_vault_cdms__v=True),
            record(3, 2, name__v="A "), record(9, 9, id=None, name__v="other"), record(8, 1, id=6, name__v="B")]
    got = {(r.page_no, r.field): (r.old_value, r.new_value) for r in field_changes(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(3, "name__v"): ("A", "A "), (3, "connect_to_vault_cdms__v"): ("true", None), (4, "organization_names"): ("X", "Y")}


def test_previous_value_across_ranges(spark):
    rows = [("a" if i % 3 else "b", i, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, i long, v string").repartition(8)
    got = {r.i: r.before for r in previous_in_order(df, "k", ["i"], "v", "before").collect()}
    last: dict[str, str] = {}
    for k, i, v in rows:
        assert got[i] == last.get(k)
        last[k] = v
