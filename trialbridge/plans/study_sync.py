"""The study sync and its incremental bookkeeping.

A sync run reads landed result pages with a declared schema, keeps only
complete extracts, selects eligible studies changed after the flow's cursor,
replaces their organisation list by a partner label, writes the rows as CSV
into the run's own folder and, only after that write, appends the new cursor.

Each public function ``name(spark, base)`` reads the landed tables of the
folder ``base`` and returns one result DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.text import blank_sentinels
from trialbridge.operators import incremental as I
from trialbridge.operators.studies import ELIGIBILITY_FIELDS, latest_records
from trialbridge.plans import sqltext as sql
from trialbridge.plans.assignments import ELIGIBLE_SQL, LOOKUPS_SQL, DISTINCT_PERSONS_SQL, eligible_people
from trialbridge.plans.studies import ELIGIBLE_WHERE, LATEST_SQL, PAGE_SUMMARY_SQL, RECORDS_SQL
from trialbridge.session import shared_dir, work_dir
from trialbridge.sinks import files, merge
from trialbridge.sources import pages as page_source
from trialbridge.sources import tables

FLOW = "study_sync"


def sync_run(spark: SparkSession, pages: DataFrame, out_root: str, cursor: str | None = None,
             policy: str = "strict") -> DataFrame:
    """One sync run over ``pages``; returns the rows written.

    The run's output goes to ``out_root/runs/from=<cursor>``, so a replay of the
    same run overwrites its own folder; in the file, null and whole-cell '[]' or
    'null' text are written as empty cells; the cursor table under
    ``out_root/_cursor`` is appended only after the write, and not at all when
    nothing was written.

    ``policy`` "strict" keeps complete extracts only. "tolerant" also keeps the
    pages before an extract's first failed page (nothing after a session
    expiry), but the cursor moves only over rows of complete extracts, so an
    incomplete extract is fetched again by the next run.
    """
    cursor_path = os.path.join(out_root, "_cursor")
    start = cursor or files.current_cursor(spark, cursor_path, FLOW, None)
    start = rules.DEFAULT_CURSOR if start is None else start
    start_text = start if isinstance(start, str) else start.isoformat()
    if policy == "strict":
        records = page_source.complete_records(pages).withColumn("_complete", F.lit(True))
    elif policy == "tolerant":
        whole = page_source.complete_extract_ids(pages).withColumn("_complete", F.lit(True))
        kept = page_source.scan_tolerant_extract(pages).select(*page_source.LOCATOR)
        records = (page_source.landed_records(pages).join(kept, page_source.LOCATOR)
                   .join(whole, "extract_id", "left").fillna(False, ["_complete"]))
    else:
        raise ValueError(f"unknown page policy: {policy}")
    rows = I.study_sync_rows(records, start, keep=("_complete",)).cache()
    mark = rows.agg(F.max(F.when(F.col("_complete"), F.col("modified_date__v"))).alias("m"),
                    F.count("*").alias("n")).first()
    rows = rows.drop("_complete")
    if mark["n"] > 0:
        run_dir = os.path.join(out_root, "runs", "from=" + start_text.replace(":", ""))
        text_cols = {f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"}
        files.write_csv(rows.select(*[blank_sentinels(c).alias(c) if c in text_cols else F.col(c)
                                      for c in rows.columns]), run_dir)
        if mark["m"] is not None:
            files.append_cursor(spark, cursor_path, FLOW, None, mark["m"])
    return rows


def study_sync(spark: SparkSession, base: str, cursor: str | None = None,
               out_root: str | None = None) -> DataFrame:
    """Eligible studies changed after ``cursor`` from complete extracts, labelled by partner.

    Without ``cursor`` the run goes on from the one stored in ``out_root``.
    """
    out_root = out_root or work_dir(spark, "study_sync")
    return sync_run(spark, tables.pages(spark, base), out_root, cursor)


def study_cursor_replay(spark: SparkSession, base: str, cursor: str = rules.DEFAULT_CURSOR) -> DataFrame:
    """The sync replayed run by run, one run per extract."""
    shared_dir(spark)
    return I.cursor_replay(tables.pages(spark, base, ELIGIBILITY_FIELDS), cursor)


def replay_runs(spark: SparkSession, pages: DataFrame, out_root: str, cursor: str = rules.DEFAULT_CURSOR) -> DataFrame:
    """Run the sync run by run, one run per extract in ascending extract_id, in bulk.

    One job writes every run's rows into its own ``extract_id=`` folder below
    ``out_root/runs``; only after that write are the runs' cursor entries (one
    per run that wrote rows) appended to ``out_root/_cursor``. Returns the
    cursor table as stored.
    """
    replay = I.cursor_replay(pages, cursor)
    rows = I.replay_rows(pages, replay)
    files.write_extracts(rows, os.path.join(out_root, "runs"))
    cursor_path = os.path.join(out_root, "_cursor")
    I.cursor_commit_log(replay, FLOW).write.mode("append").parquet(cursor_path)
    return spark.read.schema(files.CURSOR_SCHEMA).parquet(cursor_path)


def cursor_commit_log(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The append-only cursor table that run-by-run syncs leave behind."""
    shared_dir(spark)
    return replay_runs(spark, tables.pages(spark, base), out_root or work_dir(spark, "study_sync_runs"))


def missed_late_records(spark: SparkSession, base: str) -> DataFrame:
    """Eligible records that run-by-run syncs never write because they landed late."""
    shared_dir(spark)
    pages = tables.pages(spark, base, ELIGIBILITY_FIELDS)
    return I.missed_late_records(pages, I.cursor_replay(pages))


def run_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per extract: records retrieved and rows the sync saves."""
    return I.run_row_counts(tables.pages(spark, base, ELIGIBILITY_FIELDS))


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """The cursor each incremental flow would move to."""
    complete = page_source.complete_records(tables.pages(spark, base, ELIGIBILITY_FIELDS))
    sync = I.changed_eligible(complete, rules.DEFAULT_CURSOR)
    persons = eligible_people(spark, base)
    return I.high_water_mark(sync, FLOW).unionByName(I.high_water_mark(persons, "person_export"))


def study_current_upsert(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge the records of complete extracts into the current-state study table."""
    table_path = table_path or work_dir(spark, "study_current")
    records = page_source.complete_records(tables.pages(spark, base)).select(
        *page_source.LOCATOR, *page_source.RECORD_COLUMNS)
    return merge.merge(spark, table_path, records, latest_records)


# Reference SQL (DuckDB).
_COMPLETE = f"{RECORDS_SQL}, {PAGE_SUMMARY_SQL}"
_LABEL_NAMES = ("list_filter(list_transform(organization_names.data, lambda o: o['organization__vr.name__v']), "
                "lambda n: n IS NOT NULL)")
_SYNC_COLS = ", ".join(["extract_id", "page_no", "record_no"] + [
    c if c != "organization_names" else
    (f"CASE WHEN {sql.clean(f"array_to_string({_LABEL_NAMES}, ', ')")} = '' THEN '' "
     + " ".join(f"WHEN lower(array_to_string({_LABEL_NAMES}, ', ')) LIKE '%{k}%' THEN '{rules.IRT_LABEL}'"
                for k in rules.PARTNER_KEYWORDS)
     + f" ELSE '{rules.NON_IRT_LABEL}' END AS organization_names")
    for c in page_source.RECORD_COLUMNS])
STUDY_SYNC_SQL = (f"WITH {_COMPLETE} SELECT {_SYNC_COLS} FROM records WHERE extract_id IN "
                  f"(SELECT extract_id FROM extracts WHERE complete) AND {ELIGIBLE_WHERE} "
                  f"AND modified_date__v > TIMESTAMPTZ '{rules.DEFAULT_CURSOR}'")
_REPLAY = f"""{_COMPLETE},
m AS (SELECT extract_id, max(modified_date__v) AS m FROM records WHERE {ELIGIBLE_WHERE} GROUP BY extract_id),
e AS (SELECT x.extract_id, x.complete, CASE WHEN x.complete THEN m.m END AS m
      FROM extracts x LEFT JOIN m USING (extract_id)),
c AS (SELECT *, greatest(TIMESTAMPTZ '{rules.DEFAULT_CURSOR}',
                         coalesce(max(m) OVER (ORDER BY extract_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                  TIMESTAMPTZ '{rules.DEFAULT_CURSOR}')) AS cursor_before FROM e),
replay AS (
    SELECT c.extract_id, c.complete, c.cursor_before,
           (SELECT count(*) FROM records r WHERE r.extract_id = c.extract_id AND c.complete AND {ELIGIBLE_WHERE}
              AND r.modified_date__v > c.cursor_before) AS rows_written,
           CASE WHEN c.m IS NULL THEN c.cursor_before ELSE greatest(c.cursor_before, c.m) END AS cursor_after
    FROM c)"""
STUDY_CURSOR_REPLAY_SQL = f"WITH {_REPLAY} SELECT * FROM replay"
CURSOR_COMMIT_LOG_SQL = (f"WITH {_REPLAY} SELECT 'study_sync' AS flow, extract_id, cursor_after AS cursor "
                         "FROM replay WHERE rows_written > 0")
MISSED_LATE_RECORDS_SQL = f"""WITH {_REPLAY}
SELECT r.extract_id, r.page_no, r.record_no, r.id, r.modified_date__v, p.cursor_before,
       CAST(floor((epoch_us(p.cursor_before) - epoch_us(r.modified_date__v)) / 1000000) AS BIGINT) AS lag_seconds
FROM records r JOIN replay p USING (extract_id)
WHERE p.complete AND {ELIGIBLE_WHERE} AND (r.modified_date__v IS NULL OR r.modified_date__v <= p.cursor_before)"""
RUN_ROW_COUNTS_SQL = f"""WITH {_COMPLETE},
sync AS ({STUDY_SYNC_SQL.replace('WITH ' + _COMPLETE, '')})
SELECT x.extract_id, (SELECT count(*) FROM records r WHERE r.extract_id = x.extract_id) AS retrieved,
       (SELECT count(*) FROM sync s WHERE s.extract_id = x.extract_id) AS saved, x.complete
FROM extracts x"""
HIGH_WATER_MARK_SQL = f"""WITH {_COMPLETE}, {LATEST_SQL}, {DISTINCT_PERSONS_SQL}, {LOOKUPS_SQL}, {ELIGIBLE_SQL},
sync AS ({STUDY_SYNC_SQL.replace('WITH ' + _COMPLETE, '')})
SELECT 'study_sync' AS flow, max(modified_date__v) AS mark, count(*) AS row_count FROM sync
UNION ALL SELECT 'person_export', max(modified_date__v), count(*) FROM eligible"""
STUDY_CURRENT_UPSERT_SQL = f"""WITH {_COMPLETE}
SELECT extract_id, page_no, record_no, {', '.join(page_source.RECORD_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_date__v DESC NULLS LAST, extract_id DESC,
                                 page_no DESC, record_no DESC) AS rn
    FROM records WHERE extract_id IN (SELECT extract_id FROM extracts WHERE complete)) WHERE rn = 1"""
