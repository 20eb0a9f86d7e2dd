"""Release gate, bulk bodies, CSV chunks and the study-site lookup export, checked
against plain Python over the same rows."""

from __future__ import annotations

import csv
import io
import json
import os

import pytest

from tests.oracle import duck
from trialbridge import rules
from trialbridge.plans import studies, user_import


def _expected_released(base):
    verdicts = duck(base, user_import.USER_IMPORT_VALIDATION_SQL)
    rejected = set(verdicts[verdicts.error_code.notna()].source_file)
    tpl = duck(base, "SELECT * FROM import_template")
    tpl = tpl[~tpl.source_file.isin(rejected)].sort_values(["source_file", "row_idx"])
    return tpl, set(verdicts.source_file) - rejected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_release_batches(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tpl, released = _expected_released(base)
    got = user_import.user_import_release(spark, base, batch_size=7).collect()
    assert {r.source_file for r in got} == released
    by_file = {}
    for r in sorted(got, key=lambda r: (r.source_file, r.batch_no)):
        body = json.loads(r.payload)
        assert body["append_site_country_access"] is True
        assert len(body["users"]) == r.row_count <= 7
        assert list(body["users"][0]) == list(rules.TEMPLATE_HEADERS)
        by_file.setdefault(r.source_file, []).extend(body["users"])
    for f, grp in tpl.groupby("source_file"):
        want = [{h: ("" if v is None or v != v else v) for h, v in zip(rules.TEMPLATE_HEADERS, row)}
                for row in grp[list(rules.TEMPLATE_COLUMNS)].itertuples(index=False, name=None)]
        assert by_file[f] == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_chunks(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tpl, released = _expected_released(base)
    got = user_import.user_import_csv_chunks(spark, base, chunk_size=5).collect()
    by_file = {}
    for r in sorted(got, key=lambda r: (r.source_file, r.chunk_no)):
        assert r.content_type == "text/csv"
        rows = list(csv.reader(io.StringIO(r.body)))
        assert rows[0] == list(rules.TEMPLATE_HEADERS)
        assert len(rows) - 1 == r.row_count <= 5
        by_file.setdefault(r.source_file, []).extend(rows[1:])
    assert set(by_file) == released
    for f, grp in tpl.groupby("source_file"):
        want = [["" if v is None or v != v else v for v in row]
                for row in grp[list(rules.TEMPLATE_COLUMNS)].itertuples(index=False, name=None)]
        assert by_file[f] == want


def test_study_site_snapshot_export_round_trip(spark, small, scratch):
    out = os.path.join(scratch, "export")
    got = studies.study_site_snapshot_export(spark, small, out_dir=out).collect()
    nested = studies.active_sites_nested(spark, small).collect()
    assert len(got) == len(nested)
    want = sorted((n.study_name, [s.name for s in n.sites]) for n in nested)
    have = sorted((r.name__v, [d["name__v"] for d in json.loads(r.sites__vr)["data"]]) for r in got)
    assert have == want
    assert all(r.site_count == len(json.loads(r.sites__vr)["data"]) for r in got)
