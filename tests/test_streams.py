"""Streaming jobs: the final result equals the batch job, whatever the batch
boundaries, and a restart from saved progress changes nothing."""

from __future__ import annotations

import os
import pytest

from tests.oracle import assert_same, rows_of_spark
from trialbridge.plans import streams, studies, study_create, study_sync, user_import
from trialbridge.streaming import create_outcomes, hourly_changes, page_health, study_sync_stream, template_validation


def _split(spark, base, table, scratch, parts=5):
    """The table re-landed as several files, one per micro-batch."""
    out = os.path.join(scratch, table)
    spark.read.parquet(os.path.join(base, f"{table}.parquet")).repartition(parts).write.parquet(out)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_study_sync_stream_equals_batch(spark, scale, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    src = _split(spark, base, "study_page", scratch)
    out = study_sync_stream.run(spark, src, os.path.join(scratch, "sync"), max_files_per_trigger=1)
    want = study_sync.study_sync(spark, base, out_root=os.path.join(scratch, "batch"))
    assert rows_of_spark(out) == rows_of_spark(want)
    marks = [r.modified_date__v for r in want.collect() if r.modified_date__v is not None]
    assert study_sync_stream.stored_cursor(spark, os.path.join(scratch, "sync")) == (max(marks) if marks else None)


def test_study_sync_stream_restart(spark, small, scratch):
    src = _split(spark, small, "study_page", scratch)
    root = os.path.join(scratch, "sync")
    q = study_sync_stream.start(spark, src, root, max_files_per_trigger=1)
    q.awaitTermination()
    first = rows_of_spark(study_sync_stream.result(spark, root))
    _forget_last_commit(root)
    study_sync_stream.run(spark, src, root, max_files_per_trigger=1)
    assert rows_of_spark(study_sync_stream.result(spark, root)) == first


def test_study_sync_stream_writes_one_file_per_extract(spark, medium, scratch):
    """However many tasks hold an extract's rows: a file from each of them would multiply the small files."""
    root = os.path.join(scratch, "sync")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        study_sync_stream.run(spark, _split(spark, medium, "study_page", scratch), root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for part in ("output", "staging", "page_summaries"):
        files = [sum(f.endswith(".parquet") for f in names) for _, _, names in os.walk(os.path.join(root, part))]
        assert max(files) == 1 and sum(files) > 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_page_health_equals_completeness(spark, scale, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    src = _split(spark, base, "study_page", scratch)
    got = page_health.run(spark, src, os.path.join(scratch, "health"), max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(studies.extract_completeness(spark, base))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_template_validation_stream(spark, scale, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    src = _split(spark, base, "import_template", scratch)
    got = template_validation.run(spark, src, spark.read.parquet(os.path.join(base, "cdms_study.parquet")),
                                  spark.read.parquet(os.path.join(base, "user_account.parquet")),
                                  os.path.join(scratch, "tv"), max_files_per_trigger=1)
    assert_same(got, base, user_import.USER_IMPORT_VALIDATION_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_create_outcome_stream(spark, scale, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    src = _split(spark, base, "create_run_log", scratch)
    root = os.path.join(scratch, "co")
    cdms = os.path.join(base, "cdms_study.parquet")
    got = create_outcomes.run(spark, src, cdms, root, max_files_per_trigger=1)
    assert_same(got, base, study_create.STUDY_CREATE_RECONCILE_SQL)
    want_ledger = sum(1 for r in got.collect() if r.reason is not None)
    assert create_outcomes.ledger(spark, root).count() == want_ledger
    _forget_last_commit(root)
    create_outcomes.run(spark, src, cdms, root, max_files_per_trigger=1)
    assert create_outcomes.ledger(spark, root).count() == want_ledger


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hourly_changes(spark, scale, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    src = _split(spark, base, "study_person", scratch)
    got = hourly_changes.run(spark, src, os.path.join(scratch, "hc"), max_files_per_trigger=1)
    assert_same(got, base, streams.ASSIGNMENT_CHANGES_HOURLY_SQL)


def test_registered_streams_run_on_tables(spark, small):
    assert_same(streams.page_health_stream(spark, small), small, studies.EXTRACT_COMPLETENESS_SQL)
    assert_same(streams.assignment_changes_hourly(spark, small), small, streams.ASSIGNMENT_CHANGES_HOURLY_SQL)


def test_create_outcome_stream_rows_in_reverse_order(spark, small, scratch):
    """Rows landing after later rows of their run (halt found late) still end HALTED."""
    log = spark.read.parquet(os.path.join(small, "create_run_log.parquet"))
    src = os.path.join(scratch, "log_rev")
    # Re-land the log in four files, highest row positions first.
    for i, part in enumerate([log.where(f"row_idx % 4 = {3 - k}") for k in range(4)]):
        part.write.mode("append").parquet(src) if i else part.write.parquet(src)
    got = create_outcomes.run(spark, src, os.path.join(small, "cdms_study.parquet"),
                              os.path.join(scratch, "co"), max_files_per_trigger=1)
    assert_same(got, small, study_create.STUDY_CREATE_RECONCILE_SQL)


def _forget_last_commit(root):
    """Drop the newest committed batch so the next start replays it."""
    commits = os.path.join(root, "_checkpoint", "commits")
    last = sorted((c for c in os.listdir(commits) if not c.startswith(".")), key=int)[-1]
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_restarts_replay_without_duplicates(spark, small, scratch):
    cdms = spark.read.parquet(os.path.join(small, "cdms_study.parquet"))
    users = spark.read.parquet(os.path.join(small, "user_account.parquet"))
    jobs = [
        ("import_template", lambda src, root: template_validation.run(spark, src, cdms, users, root, 1),
         user_import.USER_IMPORT_VALIDATION_SQL),
        ("study_page", lambda src, root: page_health.run(spark, src, root, 1), studies.EXTRACT_COMPLETENESS_SQL),
        ("create_run_log", lambda src, root: create_outcomes.run(spark, src, os.path.join(small, "cdms_study.parquet"), root, 1),
         study_create.STUDY_CREATE_RECONCILE_SQL),
        ("study_person", lambda src, root: hourly_changes.run(spark, src, root, max_files_per_trigger=1),
         streams.ASSIGNMENT_CHANGES_HOURLY_SQL),
    ]
    for table, run, sql in jobs:
        src = _split(spark, small, table, scratch)
        root = os.path.join(scratch, f"restart-{table}")
        run(src, root)
        _forget_last_commit(root)
        assert_same(run(src, root), small, sql)
