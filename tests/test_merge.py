"""Keyed current-state tables: idempotent and order-independent merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from trialbridge.operators import directory
from trialbridge.operators.assignments import PERSON_COLUMNS, latest_assignment_versions
from trialbridge.plans import user_import
from trialbridge.sinks import merge


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_assignment_merge_in_any_order(spark, small, scratch):
    persons = spark.read.parquet(os.path.join(small, "study_person.parquet")).select(*PERSON_COLUMNS)
    early = persons.where("landed_at < '2025-01-01'")
    late = persons.where("landed_at >= '2025-01-01'")
    a = os.path.join(scratch, "a")
    merge.merge(spark, a, late, latest_assignment_versions)
    got = merge.merge(spark, a, early, latest_assignment_versions)
    once = latest_assignment_versions(persons)
    assert _rows(got) == _rows(once)
    again = merge.merge(spark, a, persons, latest_assignment_versions)
    assert _rows(again) == _rows(once)


def test_directory_merge_counts_each_account_once(spark, small, scratch):
    table = os.path.join(scratch, "dir")
    first = user_import.user_directory_merge(spark, small, table)
    second = user_import.user_directory_merge(spark, small, table)
    want = directory.user_directory_current(spark.read.parquet(os.path.join(small, "user_account.parquet")))
    assert _rows(first) == _rows(want)
    assert _rows(second) == _rows(want)


def test_directory_merge_in_two_parts(spark, small, scratch):
    accounts = spark.read.parquet(os.path.join(small, "user_account.parquet"))
    table = os.path.join(scratch, "dir2")
    entries = directory.directory_entries(accounts)
    key = ["system", "user_key"]
    merge.merge(spark, table, entries.where("id % 2 = 0"), directory.pick_current_account, batch_col="id", key=key)
    got = merge.merge(spark, table, entries, directory.pick_current_account, batch_col="id", key=key).drop("snapshot_at")
    assert _rows(got) == _rows(directory.user_directory_current(accounts))


def test_merge_keeps_previous_version_readable(spark, small, scratch):
    persons = spark.read.parquet(os.path.join(small, "study_person.parquet")).select(*PERSON_COLUMNS)
    path = os.path.join(scratch, "v")
    merge.merge(spark, path, persons.limit(10), latest_assignment_versions)
    assert merge.current_version(spark, path) == 1
    merge.merge(spark, path, persons, latest_assignment_versions)
    assert merge.current_version(spark, path) == 2
    assert merge.read_current(spark, path, version=1).count() <= 10


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    # Made-up states of 100 keys, then a newer one for two of them and a new key.
    def latest(df):
        return df.groupBy("id").agg(F.max("state").alias("state"))

    path = os.path.join(scratch, "t")
    merge.merge(spark, path, spark.range(100).selectExpr("id", "'a' state"), latest, buckets=16)
    assert set(merge.manifest(spark, path).values()) == {1}
    new = spark.createDataFrame([(3, "b"), (4, "b"), (200, "b")], "id long, state string")
    for _ in range(2):
        got = merge.merge(spark, path, new, latest, buckets=5)
        assert {r.id: r.state for r in got.collect()} == {i: "b" if i in (3, 4) else "a" for i in range(100)} | {200: "b"}
    versions = merge.manifest(spark, path)
    assert len(versions) == 16 and sorted(set(versions.values())) == [1, 3]
    assert sum(v == 3 for v in versions.values()) <= 3
    merge.merge(spark, path, new.limit(0), latest)
    assert merge.manifest(spark, path) == versions


def test_merge_of_nothing_into_a_new_table(spark, scratch):
    empty = spark.range(0)
    assert merge.merge(spark, os.path.join(scratch, "e"), empty, lambda d: d).collect() == []
    assert merge.merge(spark, os.path.join(scratch, "e"), spark.range(3), lambda d: d.distinct()).count() == 3


def test_study_table_merged_extract_by_extract_in_any_order(spark, small, scratch):
    from trialbridge.operators.studies import latest_records
    from trialbridge.sources import pages as page_source
    from trialbridge.sources import tables

    records = page_source.complete_records(tables.pages(spark, small)).select(
        *page_source.LOCATOR, *page_source.RECORD_COLUMNS)
    ids = sorted(r.extract_id for r in records.select("extract_id").distinct().collect())
    path = os.path.join(scratch, "studies")
    for e in reversed(ids):
        merged = merge.merge(spark, path, records.where(records.extract_id == e), latest_records)
    again = merge.merge(spark, path, records.where(records.extract_id == ids[0]), latest_records)
    want = latest_records(records)
    assert _rows(merged) == _rows(want) == _rows(again)
