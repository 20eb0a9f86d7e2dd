"""Incremental study sync: cursors, run-by-run replay and late records.

The source is polled in runs; each run keeps records changed strictly after
the flow's cursor and, once its output is written, moves the cursor to the
largest change time it wrote. Records that land after the cursor has passed
their change time are never picked up by such runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.nested import organization_names, partner_label
from trialbridge.operators.ordering import running_max_before
from trialbridge.operators.studies import eligible_condition
from trialbridge.session import shared_dir
from trialbridge.sources.pages import (
    LOCATOR,
    RECORD_COLUMNS,
    landed_records,
    once,
    page_summary,
    summarize_extracts,
)


def cursor_literal(cursor) -> F.Column:
    """A cursor as a timestamp literal: ISO-8601 text (with its zone, e.g. 'Z'),
    or a timestamp value as read back from a cursor table."""
    return F.to_timestamp(F.lit(cursor)) if isinstance(cursor, str) else F.lit(cursor).cast("timestamp")


def changed_eligible(records: DataFrame, cursor, milestone_sets: Iterable[str] = rules.MILESTONE_SETS) -> DataFrame:
    """Eligible records changed strictly after ``cursor``, one copy of each."""
    return once(records.where(eligible_condition(milestone_sets) & (F.col("modified_date__v") > cursor_literal(cursor))))


def study_sync_rows(complete_records: DataFrame, cursor=rules.DEFAULT_CURSOR,
                    milestone_sets: Iterable[str] = rules.MILESTONE_SETS,
                    keywords: Iterable[str] = rules.PARTNER_KEYWORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Eligible records changed strictly after ``cursor``, organisations replaced
    by a label (``keep`` names extra input columns to carry along)."""
    label = partner_label(organization_names(F.col("organization_names")), keywords)
    return (changed_eligible(complete_records, cursor, milestone_sets)
            .withColumn("organization_names", label)
            .select(*LOCATOR, *RECORD_COLUMNS, *keep))


def extracts_with_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-extract completeness, and the records of every page with copies (see ``landed_records``)."""
    return summarize_extracts(page_summary(pages)).drop("expired"), landed_records(pages)


def cursor_replay(pages: DataFrame, cursor: str = rules.DEFAULT_CURSOR,
                  milestone_sets: Iterable[str] = rules.MILESTONE_SETS) -> DataFrame:
    """One run per extract in ascending extract_id: the cursor before and after
    each run and how many rows it writes.

    The cursor after a run is the larger of the cursor before it and the
    largest eligible change time of a complete extract, so each run's starting
    cursor is a running maximum over earlier extracts (computed blockwise, see
    ``running_max_before``) instead of a sequential loop.
    """
    shared_dir(pages.sparkSession)
    extracts, records = extracts_with_records(pages)
    # Two narrow tables, each used twice below, written once to the shared
    # checkpoint folder instead of re-reading the pages for every use.
    eligible = (once(records.where(eligible_condition(milestone_sets)))
                .select("extract_id", "modified_date__v").checkpoint())
    per_extract = eligible.groupBy("extract_id").agg(F.max("modified_date__v").alias("_m"))
    ext = (extracts.select("extract_id", "complete").join(per_extract, "extract_id", "left")
           .withColumn("_m", F.when(F.col("complete"), F.col("_m"))).checkpoint())
    ext = running_max_before(ext, "extract_id", "_m", cursor_literal(cursor), "cursor_before").checkpoint()
    written = (eligible.join(ext.where("complete").select("extract_id", "cursor_before"), "extract_id")
               .where(F.col("modified_date__v") > F.col("cursor_before"))
               .groupBy("extract_id").agg(F.count("*").alias("_n")))
    return (ext.join(written, "extract_id", "left")
            .select("extract_id", "complete", "cursor_before",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("rows_written"),
                    F.greatest("cursor_before", "_m").alias("cursor_after")))


def replay_rows(pages: DataFrame, replay: DataFrame, milestone_sets: Iterable[str] = rules.MILESTONE_SETS,
                keywords: Iterable[str] = rules.PARTNER_KEYWORDS) -> DataFrame:
    """The rows each replayed run writes: eligible records of its complete extract
    changed after that run's starting cursor, labelled like the study sync."""
    _, records = extracts_with_records(pages)
    runs = replay.where("complete").select("extract_id", "cursor_before")
    label = partner_label(organization_names(F.col("organization_names")), keywords)
    return (once(records.where(eligible_condition(milestone_sets))).join(runs, "extract_id")
            .where(F.col("modified_date__v") > F.col("cursor_before"))
            .withColumn("organization_names", label)
            .select(*LOCATOR, *RECORD_COLUMNS))


def cursor_commit_log(replay: DataFrame, flow: str = "study_sync") -> DataFrame:
    """The cursor entries run-by-run syncs append: one per run that wrote rows."""
    return replay.where(F.col("rows_written") > 0).select(
        F.lit(flow).alias("flow"), "extract_id", F.col("cursor_after").alias("cursor"))


def missed_late_records(pages: DataFrame, replay: DataFrame,
                        milestone_sets: Iterable[str] = rules.MILESTONE_SETS) -> DataFrame:
    """Eligible records of complete extracts that a run-by-run sync never writes."""
    _, records = extracts_with_records(pages)
    runs = replay.where("complete").select("extract_id", "cursor_before")
    lag = F.floor((F.unix_micros("cursor_before") - F.unix_micros("modified_date__v")) / F.lit(1_000_000))
    return (once(records.where(eligible_condition(milestone_sets))).join(runs, "extract_id")
            .where(F.col("modified_date__v").isNull() | (F.col("modified_date__v") <= F.col("cursor_before")))
            .select(*LOCATOR, "id", "modified_date__v", "cursor_before", lag.cast("bigint").alias("lag_seconds")))


def run_row_counts(pages: DataFrame, cursor: str = rules.DEFAULT_CURSOR) -> DataFrame:
    """Per extract: records retrieved, rows the study sync saves, completeness."""
    extracts, records = extracts_with_records(pages)
    complete = records.join(extracts.where("complete").select("extract_id"), "extract_id", "left_semi")
    saved = changed_eligible(complete, cursor).groupBy("extract_id").agg(F.count("*").alias("saved"))
    return (extracts.join(saved, "extract_id", "left")
            .select("extract_id", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("retrieved"),
                    F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved"), "complete"))


def high_water_mark(rows: DataFrame, flow: str) -> DataFrame:
    """The largest non-null change time among ``rows`` (null when none) and the row count."""
    return rows.agg(F.lit(flow).alias("flow"), F.max("modified_date__v").alias("mark"),
                    F.count("*").alias("row_count"))
