"""Streaming jobs run to completion over the landed tables of a folder.

Each ``name(spark, base)`` starts the stream with an available-now trigger,
lets it process everything that has landed, and returns the result table the
stream maintains. Progress and state live below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialbridge import rules
from trialbridge.plans.user_import import USER_IMPORT_VALIDATION_SQL
from trialbridge.session import work_dir
from trialbridge.sources import tables
from trialbridge.streaming import create_outcomes, hourly_changes, page_health, study_sync_stream as sync
from trialbridge.streaming import template_validation


def study_sync_stream(spark: SparkSession, base: str, cursor: str = rules.DEFAULT_CURSOR) -> DataFrame:
    """The study sync as a restartable stream over landed result pages."""
    return sync.run(spark, tables.path_of(base, "study_page"), work_dir(spark, "study_sync_stream"), cursor)


def page_health_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each extract's completeness and first failure, kept up to date as pages land."""
    return page_health.run(spark, tables.path_of(base, "study_page"), work_dir(spark, "page_health"))


def template_validation_stream(spark: SparkSession, base: str) -> DataFrame:
    """Template rows validated as their files land."""
    return template_validation.run(spark, tables.path_of(base, "import_template"), tables.read(spark, base, "cdms_study"),
                                   tables.read(spark, base, "user_account"), work_dir(spark, "template_validation"))


def create_outcome_stream(spark: SparkSession, base: str) -> DataFrame:
    """Creation-run outcomes reconciled as responses are logged."""
    return create_outcomes.run(spark, tables.path_of(base, "create_run_log"), tables.path_of(base, "cdms_study"),
                               work_dir(spark, "create_outcomes"))


def assignment_changes_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly assignment changes by change time; rows landing over two days late are counted apart."""
    return hourly_changes.run(spark, tables.path_of(base, "study_person"), work_dir(spark, "hourly_changes"))


TEMPLATE_VALIDATION_STREAM_SQL = USER_IMPORT_VALIDATION_SQL
ASSIGNMENT_CHANGES_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, modified_date__v, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) FILTER (WHERE NOT late) AS changes, count(DISTINCT id) FILTER (WHERE NOT late) AS distinct_ids,
       count(*) FILTER (WHERE late) AS late_dropped
FROM (SELECT *, epoch_us(landed_at) - epoch_us(modified_date__v) > CAST({rules.LATE_LANDING_SECONDS} AS BIGINT) * 1000000 AS late
      FROM study_person WHERE modified_date__v IS NOT NULL)
GROUP BY 1"""
