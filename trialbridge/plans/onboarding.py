"""Getting studies and their staff into the target: what is missing, and the staff flow end to end, in which eligible
assignments become template rows, are validated and sent as user imports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.text import clean
from trialbridge.operators import assignments as A
from trialbridge.operators import creation, directory, readiness, sites, validation
from trialbridge.operators.ordering import overall_position
from trialbridge.plans import assignments as people
from trialbridge.plans import sqltext as sql
from trialbridge.plans.studies import LATEST_SQL, RECORDS_SQL, latest_names
from trialbridge.plans.study_create import OUTCOMES_SQL
from trialbridge.plans.user_import import USER_IMPORT_VALIDATION_SQL
from trialbridge.session import stored, work_dir
from trialbridge.sinks import delivery, files, payloads
from trialbridge.sources import tables


def onboard(spark: SparkSession, eligible: DataFrame, site_sets: DataFrame, user_keys: DataFrame, send: delivery.Sender,
            out_root: str, batch_size: int = payloads.DEFAULT_BATCH, security_policy: str = "") -> DataFrame:
    """Requests target accounts for ``eligible`` assignments, person by person all or nothing.

    Each assignment becomes a template row and is checked like an import file. If one row of a person is rejected,
    none of that person's is sent. The rest is sent in batches of ``batch_size`` ordered by user and assignment id.
    Below ``out_root`` the job leaves the verdicts, an error report as CSV and the answer to every batch; a rerun
    sends only batches without a recorded success.

    Returns ``id``, ``user_key``, ``error_code`` and ``batch_no``, which is null for rows that were not sent.
    """
    rows = people.template_rows(eligible, security_policy, keep=("id",)).toDF(*rules.TEMPLATE_COLUMNS, "id")
    # A person's rows are what a template file is to the import.
    rows = rows.withColumns({"source_file": clean("user_name"), "row_idx": F.col("id"), "row": F.struct(*rows.columns)})
    checked = validation.validate_first_error(rows, site_sets, user_keys, keep=("row",))
    checked = stored(checked.select("row_idx", "row.*", "source_file", "error_code", "message"), os.path.join(out_root, "verdicts"))
    rejected = checked.where("error_code IS NOT NULL")
    files.write_csv(rejected.select("id", "user_name", "study", "error_code", "message"), os.path.join(out_root, "error_report"))
    sendable = checked.where("error_code IS NULL").join(rejected.select("source_file").distinct(), "source_file", "left_anti")
    numbered = overall_position(sendable, ["source_file", "id"])
    batches = payloads.user_import_batches(
        numbered.select(F.lit("onboarding").alias("source_file"), F.col("position").alias("row_idx"), *rules.TEMPLATE_COLUMNS), batch_size)
    requests = batches.select(delivery.request_id("batch_no", "payload").alias("request_id"), "batch_no", F.col("payload").alias("body"))
    delivery.deliver_once(spark, requests, send, os.path.join(out_root, "responses"))
    sent = numbered.select("id", F.floor(F.col("position") / batch_size).cast("int").alias("batch_no"))
    return checked.join(sent, "id", "left").select("id", F.col("source_file").alias("user_key"), "error_code", "batch_no")


def staff_onboarding(spark: SparkSession, base: str, send: delivery.Sender = delivery.accept_all, out_root: str | None = None,
                     batch_size: int = payloads.DEFAULT_BATCH) -> DataFrame:
    """The onboarding of all currently eligible staff. Without a sender it is a dry run."""
    return onboard(spark, people.eligible_current(spark, base), sites.study_site_sets(tables.read(spark, base, "cdms_study")),
                   directory.distinct_user_keys(tables.read(spark, base, "user_account")), send,
                   out_root or work_dir(spark, "onboarding"), batch_size)


def study_readiness(spark: SparkSession, base: str) -> DataFrame:
    """For every active study, what still keeps it from starting in the target system."""
    target = tables.read(spark, base, "cdms_study")
    current = A.with_type_and_role(A.latest_assignment_versions(tables.read(spark, base, "study_person")),
                                   tables.read(spark, base, "person_type"), tables.read(spark, base, "team_role"))
    return readiness.study_readiness(
        latest_names(spark, base), tables.read(spark, base, "study_site"), sites.study_site_sets(target),
        creation.reconcile(tables.read(spark, base, "create_run_log"), target), A.eligible_assignments(current),
        directory.distinct_user_keys(tables.read(spark, base, "user_account")))


# Reference SQL (DuckDB): the validation over template rows made from current assignments.
STAFF_ONBOARDING_SQL = f"""
WITH {RECORDS_SQL}, {LATEST_SQL}, persons AS ({people.ASSIGNMENT_CURRENT_UPSERT_SQL}), {people.LOOKUPS_SQL}, {people.ELIGIBLE_SQL},
import_template AS (SELECT {sql.clean('email__clin')} AS source_file, id AS row_idx, email__clin AS user_name, study_name AS study,
                           site_name AS site_access FROM eligible),
judged AS (SELECT *, count(error_code) OVER (PARTITION BY source_file) = 0 AS sent FROM ({USER_IMPORT_VALIDATION_SQL}))
SELECT row_idx AS id, source_file AS user_key, error_code,
       CASE WHEN sent THEN CAST((row_number() OVER (PARTITION BY sent ORDER BY source_file, row_idx) - 1) // 500 AS INTEGER) END AS batch_no
FROM judged"""
STUDY_READINESS_SQL = f"""
WITH {RECORDS_SQL}, {LATEST_SQL}, {sql.SITE_SETS_CTE}, {OUTCOMES_SQL}, persons AS ({people.ASSIGNMENT_CURRENT_UPSERT_SQL}),
{people.LOOKUPS_SQL}, {people.ELIGIBLE_SQL},
active AS (SELECT id, {sql.clean('name__v')} AS study FROM latest WHERE status__v = 'active__v'),
staff AS (SELECT study_id, {sql.clean('email__clin')} AS person, bool_or(study_role = '{rules.PRINCIPAL_INVESTIGATOR_ROLE}') AS leads
          FROM eligible WHERE {sql.clean('email__clin')} <> '' GROUP BY 1, 2),
per_study AS (SELECT study_id, count(*) FILTER (WHERE leads) AS investigators, count(*) FILTER (WHERE person NOT IN (
                  SELECT {sql.clean('user_name__v')} FROM user_account WHERE system = 'CDMS')) AS without_account FROM staff GROUP BY 1),
last AS (SELECT study_master_name, outcome FROM outcomes WHERE study_master_name <> ''
         QUALIFY row_number() OVER (PARTITION BY study_master_name ORDER BY sent_at DESC, run_id DESC, row_idx DESC) = 1),
own AS (SELECT DISTINCT study_id, {sql.clean('name__v')} AS site FROM study_site WHERE status__v = 'active__v' AND {sql.clean('name__v')} <> ''),
missing AS (SELECT a.id, count(*) AS n FROM active a JOIN own ON own.study_id = a.id LEFT JOIN site_sets ss ON ss.study = a.study AND a.study <> ''
            WHERE NOT coalesce(list_contains(ss.sites, site), false) GROUP BY a.id)
SELECT a.id, a.study, a.study <> '' AND a.study IN (SELECT study FROM site_sets) AS in_target, coalesce(m.n, 0) AS missing_sites,
       l.outcome AS last_outcome, coalesce(p.investigators, 0) AS investigators, coalesce(p.without_account, 0) AS without_account
FROM active a LEFT JOIN missing m ON m.id = a.id LEFT JOIN last l ON l.study_master_name = a.study
LEFT JOIN per_study p ON p.study_id = a.id"""
