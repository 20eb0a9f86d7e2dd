"""Validation, creation reconciliation and page completeness against plain Python
versions of the same rules, on generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from trialbridge.operators.validation import validate_first_error

# Made-up lookups: target studies with their sites, and two user directories.
SITE_SETS = {"S1": ["001", "002"], "S2": [], "S3": ["010"]}
CDMS = {"a@x.org", "both@x.org", ""}
CTMS = {"b@x.org", "both@x.org"}

cells = st.one_of(st.none(), st.sampled_from(["", " ", "\t"]),
                  st.text(alphabet=st.sampled_from([" ", ",", "0", "1", "2", "9"]), max_size=8))
studies = st.one_of(st.none(), st.sampled_from(["S1", " S2 ", "S3", "S9", "", "s1", " S1"]))
users = st.one_of(st.none(), st.sampled_from(["a@x.org", " b@x.org", "both@x.org\t", "new@x.org", "", "A@x.org"]))


def expected(row_idx, user, study, sites):
    u = (user or "").strip()
    s = (study or "").strip()
    n = row_idx + 2
    if s == "" or s not in SITE_SETS:
        return "UNKNOWN_STUDY", [], f"Row {n}: Study '{s}' does not exist for user '{u}'."
    cell = (sites or "").strip()
    tokens = [] if cell == "" else cell.split(",")
    missing = [t for t in tokens if t.strip() != "" and t.strip() not in SITE_SETS[s]]
    if missing:
        listed = "[" + ", ".join(f"'{t}'" for t in missing) + "]"
        return "UNKNOWN_SITE", missing, f"Row {n}: Site(s) {listed} do not exist for study '{s}' and user '{u}'."
    if u in CDMS and u in CTMS:
        return "EXISTS_BOTH", [], f"Row {n}: User '{u}' already exists in BOTH CDMS and CTMS."
    if u in CDMS:
        return "EXISTS_CDMS", [], f"Row {n}: User '{u}' already exists in CDMS."
    if u in CTMS:
        return "EXISTS_CTMS", [], f"Row {n}: User '{u}' already exists in CTMS."
    return None, [], None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(users, studies, cells), min_size=1, max_size=25))
def test_first_error_matches_python(spark, rows):
    tpl = spark.createDataFrame([("f.csv", i, u, s, c) for i, (u, s, c) in enumerate(rows)],
                                "source_file string, row_idx long, user_name string, study string, site_access string")
    sets = spark.createDataFrame([(k, True, v) for k, v in SITE_SETS.items()],
                                 "study string, readable boolean, sites array<string>")
    keys = spark.createDataFrame([("CDMS", k) for k in CDMS] + [("CTMS", k) for k in CTMS],
                                 "system string, user_key string")
    got = {r.row_idx: (r.error_code, list(r.missing_sites), r.message)
           for r in validate_first_error(tpl, sets, keys).collect()}
    for i, (u, s, c) in enumerate(rows):
        assert got[i] == expected(i, u, s, c), (u, s, c)


EXPIRED = '{"errors": [{"type": "INVALID_SESSION_ID"}]}'
# Made-up creation rows: names, global ids, statuses, bodies and transport errors.
names = st.sampled_from(["A", " B ", "", None, "C", "Z"])
gids = st.sampled_from(["G1", "", None, " G2"])
statuses = st.sampled_from([200, 401, 500, None])
bodies = st.sampled_from(['{"responseStatus": "SUCCESS"}', EXPIRED, "<html>x</html>", None])
errors = st.sampled_from([None, None, "Connection reset by peer"])
TARGET = {"A", "B"}


def expected_outcomes(rows):
    out = {}
    for run in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == run]
        clean = [(r, (r[2] or "").strip(), (r[3] or "").strip()) for r in mine]
        halts = [r[1] for r, n, g in clean if n and g and r[5] == EXPIRED]
        halt = min(halts) if halts else None
        for r, n, g in clean:
            status, err = r[4], r[6]
            if halt is not None and r[1] >= halt:
                outcome = "HALTED"
            elif not n or not g:
                outcome = "MISSING_REQUIRED"
            elif n in TARGET:
                outcome = "VERIFIED"
            elif status == 200 and err is None:
                outcome = "CREATED_NOT_FOUND"
            else:
                outcome = "CREATE_FAILED"
            if outcome in ("HALTED", "MISSING_REQUIRED") or status == 200:
                error = None
            elif err is not None:
                error = err
            else:
                error = None if status is None else f"HTTP {status}"
            reason = {"MISSING_REQUIRED": "Missing name or external_id", "CREATED_NOT_FOUND": "Created but not found",
                      "CREATE_FAILED": "Creation request failed"}.get(outcome)
            out[(run, r[1])] = (n, outcome, error, reason)
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2]), names, gids, statuses, bodies, errors), min_size=1, max_size=20))
def test_reconcile_matches_python(spark, raw):
    import datetime as dt

    from trialbridge.operators.creation import reconcile
    rows = [(run, i, n, g, s, b, e) for i, (run, n, g, s, b, e) in enumerate(raw)]
    log = spark.createDataFrame(
        [(run, i, n, "", g, "Org", s, b, e, dt.datetime(2025, 1, 1)) for run, i, n, g, s, b, e in rows],
        "run_id long, row_idx long, name__v string, external_id__v string, global_id__sys string, "
        "organization_name string, http_status int, response_body string, transport_error string, sent_at timestamp")
    target = spark.createDataFrame([(t,) for t in TARGET], "name__v string")
    got = {(r.run_id, r.row_idx): (r.study_master_name, r.outcome, r.error, r.reason)
           for r in reconcile(log, target).collect()}
    assert got == expected_outcomes(rows)


# Made-up landed pages: (extract, page, status, has_errors, has_next, records).
pages_st = st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(1, 4), st.sampled_from([200, 200, 200, 401, 500]),
                              st.booleans(), st.booleans(), st.integers(0, 3)), min_size=1, max_size=15)


def expected_completeness(pages):
    out = {}
    for e in {p[0] for p in pages}:
        mine = [p for p in pages if p[0] == e]
        nos = sorted({p[1] for p in mine})
        bad = sorted({p[1] for p in mine if p[2] != 200 or p[3]})
        last = max(nos)
        next_ok = all((not p[4]) if p[1] == last else p[4] for p in mine)
        complete = not bad and nos == list(range(1, last + 1)) and next_ok
        records = sum(max(p[5] for p in mine if p[1] == n) for n in nos)
        out[e] = (len(nos), records, bad[0] if bad else None, complete)
    return out


@settings(max_examples=8, deadline=None)
@given(pages_st)
def test_completeness_matches_python(spark, pages):
    import datetime as dt

    from trialbridge.sources.pages import PAGE_SCHEMA, extract_completeness
    # Copies of one page must be equal in their data, so each (extract, page) gets one record count.
    counts = {}
    for e, n, *_, k in pages:
        counts.setdefault((e, n), k)
    pages = [(e, n, s, err, nxt, counts[(e, n)]) for e, n, s, err, nxt, _ in pages]
    record = (None,) * 13 + (1,) + (None,) * 5
    rows = [(e, n, s, "next" if nxt else None, [("X", "m")] if err else [], [record] * k, dt.datetime(2025, 1, 1))
            for e, n, s, err, nxt, k in pages]
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {r.extract_id: (r.page_count, r.record_count, r.first_bad_page, r.complete)
           for r in extract_completeness(df).collect()}
    assert got == expected_completeness(pages)
