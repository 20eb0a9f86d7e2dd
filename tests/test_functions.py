"""Column functions against Python's own behaviour on made-up values."""

from __future__ import annotations

import ast
import sys

from pyspark.sql import functions as F

from trialbridge.functions import csv_field, decode_name_list, strip_ws
from trialbridge.functions.responses import response_result
from trialbridge.operators.sites import decode_site_cells, study_site_sets


def test_strip_matches_python(spark):
    ws = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
    values = [ws + "a b" + ws, "​x​", " ß ", "", ws, None, "\ta\xa0"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(strip_ws("v")).collect()]
    assert got == [None if v is None else v.strip() for v in values]


# Made-up site-list cells in the shapes the target snapshot produces.
CELLS = [
    "{'data': [{'name__v': '001'}, {'name__v': None}, {'name__v': ' 002 '}]}",
    '{"data": [{"name__v": "001"}]}',
    "{'data': [{'name__v': \"O'Neil\", 'flag': True, 'other': False}]}",
    "{'data': [{'name__v': 'a\\xa0b'}]}",
    "{'data': [{'name__v': 'None at all'}, {'x': 1}]}",
    "{'data': []}",
    "[]",
    "{'data': [{'name__v': '001'}, {'nam",
    "{'other': 1}",
    None,
]


def _python_decode(cell):
    try:
        v = ast.literal_eval(cell)
    except Exception:
        return False, []
    if not isinstance(v, dict) or not isinstance(v.get("data"), list) or not all(isinstance(x, dict) for x in v["data"]):
        return False, []
    return True, [x.get("name__v") for x in v["data"]]


def test_decode_cells_like_literal_eval(spark):
    df = spark.createDataFrame([(1, i, f"S{i}", "active__v", c) for i, c in enumerate(CELLS)],
                               "snapshot_id long, row_idx long, name__v string, status__v string, sites__vr string")
    got = {r.row_idx: (r.readable, list(r.site_names)) for r in decode_site_cells(df).collect()}
    for i, c in enumerate(CELLS):
        assert got[i] == _python_decode(c), c


def test_site_sets_last_row_wins_and_strips(spark):
    rows = [(1, 0, " S ", "active__v", "{'data': [{'name__v': '001'}]}"),
            (1, 1, "S", "active__v", "{'data': [{'name__v': ' 002'}, {'name__v': '002'}, {'name__v': ''}]}"),
            (1, 2, "T", "active__v", "[]")]
    df = spark.createDataFrame(rows, "snapshot_id long, row_idx long, name__v string, status__v string, sites__vr string")
    got = {r.study: (r.readable, list(r.sites)) for r in study_site_sets(df).collect()}
    assert got == {"S": (True, ["002"]), "T": (False, [])}


def test_csv_field_quoting(spark):
    values = ["plain", "a,b", 'say "hi"', "line\nbreak", "", None, " padded "]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(csv_field("v")).collect()]
    assert got == ["plain", '"a,b"', '"say ""hi"""', '"line\nbreak"', "", "", " padded "]


def test_response_classes(spark):
    rows = [(200, '{"responseStatus": "SUCCESS"}', None),
            (200, '{"errors": [{"type": "INVALID_SESSION_ID"}]}', None),
            (401, "<html>no</html>", None),
            (500, None, None),
            (None, None, "Connection reset by peer"),
            (401, '{"errors": [{"type": "INVALID_SESSION_ID", "message": "x"}]}', None)]
    df = spark.createDataFrame(rows, "s int, b string, t string")
    got = [r[0] for r in df.select(response_result(F.col("s"), F.col("b"), F.col("t"))).collect()]
    assert got == ["SUCCESS", "SESSION_EXPIRED", "HTTP 401", "HTTP 500", "Connection reset by peer", "SESSION_EXPIRED"]


def test_decode_name_list_schema(spark):
    df = spark.createDataFrame([("{'data': [{'name__v': 'x'}]}",)], "c string")
    assert df.select(decode_name_list(F.col("c")).alias("d")).first().d.data[0].name__v == "x"


def test_expiry_needs_a_json_object(spark):
    from trialbridge.functions.responses import body_expired, session_expired
    # Made-up bodies: only a real JSON object reports an expired session.
    error = '{"type": "INVALID_SESSION_ID"}'
    bodies = {f'{{"errors": [{error}]}}': True, f'{{"errors": ["x", null, {error}]}}': True,
              f'{{"errors": [{error}]}} and more': False, f'{{"errors": [{error}]}}, {{}}': False,
              "{'errors': [{'type': 'INVALID_SESSION_ID'}]}": False, f"[{error}]": False, f'{{"errors": {error}}}': False,
              '{"errors": "INVALID_SESSION_ID"}': False, '{"errors": ["INVALID_SESSION_ID"]}': False,
              '{"errors": []}': False, "{}": False, "INVALID_SESSION_ID": False, "": False, None: False}
    got = {r.b: r.x for r in spark.createDataFrame([(b,) for b in bodies], "b string")
           .select("b", session_expired(F.col("b")).alias("x")).collect()}
    assert got == bodies
    assert {b: body_expired(b) for b in bodies} == bodies


def test_escaped_backslashes_stay(spark):
    # Made-up cells: an escaped character, an escaped backslash before the same letters, and both.
    cells = {r"{'data': [{'name__v': 'a\x41\x42'}]}": "aAB", r"{'data': [{'name__v': 'a\\x41'}]}": r"a\x41",
             r"{'data': [{'name__v': '\\\x41'}]}": r"\A"}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r.c: r.d.data[0].name__v for r in df.select("c", decode_name_list(F.col("c")).alias("d")).collect()} == cells


def test_invert_site_first_rows(spark):
    from trialbridge.operators.sites import invert_site_first_rows
    # Made-up site-first snapshot rows: nested study lists, a repeat, a bad cell and blanks.
    rows = [("001", "{'data': [{'name__v': 'S1'}, {'name__v': ' S2 '}]}"),
            (" 002", "{'data': [{'name__v': 'S1'}]}"),
            ("003", "{'data': [{'name__v': 'S1'}, {'nam"),
            ("", "{'data': [{'name__v': 'S2'}]}"),
            ("004", '{"data": [{"name__v": null}, {"name__v": "S3"}]}')]
    df = spark.createDataFrame(rows, "name__v string, study__vr string")
    got = {r.study: list(r.sites) for r in invert_site_first_rows(df).collect()}
    assert got == {"S1": ["001", "002"], "S2": ["001"], "S3": ["004"]}
