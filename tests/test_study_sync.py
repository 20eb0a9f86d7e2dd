"""Study sync and incremental bookkeeping against reference SQL, plus run behaviour."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from trialbridge.plans import study_sync as P
from trialbridge.sinks import files

CASES = [
    ("study_sync", P.STUDY_SYNC_SQL),
    ("study_cursor_replay", P.STUDY_CURSOR_REPLAY_SQL),
    ("cursor_commit_log", P.CURSOR_COMMIT_LOG_SQL),
    ("missed_late_records", P.MISSED_LATE_RECORDS_SQL),
    ("run_row_counts", P.RUN_ROW_COUNTS_SQL),
    ("high_water_mark", P.HIGH_WATER_MARK_SQL),
    ("study_current_upsert", P.STUDY_CURRENT_UPSERT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(P, name)(spark, base), base, sql)


def test_second_run_is_empty_and_keeps_cursor(spark, small, scratch):
    from trialbridge.sources import tables
    pages = tables.pages(spark, small)
    first = P.sync_run(spark, pages, scratch)
    n = first.count()
    assert n > 0
    mark = files.current_cursor(spark, os.path.join(scratch, "_cursor"), "study_sync", None)
    assert mark is not None
    second = P.sync_run(spark, pages, scratch)
    assert second.count() == 0
    assert files.current_cursor(spark, os.path.join(scratch, "_cursor"), "study_sync", None) == mark
    written = files.read_csv(spark, os.path.join(scratch, "runs"))
    assert written.count() == n


def test_upsert_is_idempotent(spark, small, scratch):
    table = os.path.join(scratch, "current")
    once = P.study_current_upsert(spark, small, table)
    twice = P.study_current_upsert(spark, small, table)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_replayed_runs_write_before_cursor(spark, small, scratch):
    from trialbridge.sources import tables
    log = P.replay_runs(spark, tables.pages(spark, small), scratch)
    replay = {r.extract_id: r for r in P.study_cursor_replay(spark, small).collect()}
    written = spark.read.parquet(os.path.join(scratch, "runs"))
    per_run = {r.extract_id: r["count"] for r in written.groupBy("extract_id").count().collect()}
    assert per_run == {e: r.rows_written for e, r in replay.items() if r.rows_written > 0}
    assert {(r.extract_id, r.cursor) for r in log.collect()} == {
        (e, r.cursor_after) for e, r in replay.items() if r.rows_written > 0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tolerant_run_moves_cursor_over_complete_extracts_only(spark, scale, scratch):
    from trialbridge.sources import pages as page_source
    from trialbridge.sources import tables
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    pages = tables.pages(spark, base)
    rows = P.sync_run(spark, pages, scratch, policy="tolerant").collect()
    complete = {r.extract_id for r in page_source.extract_completeness(pages).collect() if r.complete}
    strict = P.study_sync(spark, base, out_root=os.path.join(scratch, "strict")).collect()
    assert {tuple(r) for r in strict} <= {tuple(r) for r in rows}
    marks = [r.modified_date__v for r in rows if r.extract_id in complete and r.modified_date__v is not None]
    stored = files.current_cursor(spark, os.path.join(scratch, "_cursor"), "study_sync", None)
    assert stored == (max(marks) if marks else None)


def test_cursor_round_trip_in_another_time_zone(spark, small, scratch):
    from trialbridge.sources import tables
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        pages = tables.pages(spark, small)
        assert P.sync_run(spark, pages, scratch).count() > 0
        # The stored cursor is read back and compared without a shift: nothing is written again.
        assert P.sync_run(spark, pages, scratch).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
