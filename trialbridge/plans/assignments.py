"""Site-staff assignment jobs and the person export.

Each public function ``name(spark, base)`` reads the landed tables of the
folder ``base`` and returns one result DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.operators import assignments as A
from trialbridge.operators import directory
from trialbridge.operators.incremental import cursor_literal
from trialbridge.plans import sqltext as sql
from trialbridge.plans.studies import ELIGIBLE_WHERE, LATEST_SQL, RECORDS_SQL, eligible_studies, latest_names
from trialbridge.sinks import files, merge
from trialbridge.session import shared_dir, work_dir
from trialbridge.sources import tables

DEFAULT_CHANGE_CURSOR = "2025-06-14T09:00:00.000Z"


def _persons(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "study_person")


def _tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def _lookups(spark: SparkSession, base: str, persons: DataFrame | None = None) -> DataFrame:
    return A.assignment_lookups(
        _persons(spark, base) if persons is None else persons,
        tables.read(spark, base, "person_type"), tables.read(spark, base, "team_role"),
        tables.read(spark, base, "study_country"), tables.read(spark, base, "study_site"),
        latest_names(spark, base))


def eligible_people(spark: SparkSession, base: str) -> DataFrame:
    """Eligible assignments by their ids, without looking up any study, country or site name."""
    return A.eligible_assignments(A.with_type_and_role(
        _persons(spark, base), tables.read(spark, base, "person_type"), tables.read(spark, base, "team_role")))


def assignment_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct assignment with person type, role, study, country and site names."""
    return _lookups(spark, base).select(*A.LOOKUP_COLUMNS)


def eligible_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Assignments that qualify for a target-system account, with their target role."""
    return A.eligible_assignments(_lookups(spark, base)).select(*A.LOOKUP_COLUMNS, "study_role")


def eligible_with_landing(spark: SparkSession, base: str) -> DataFrame:
    """``eligible_assignments`` with the time each row landed."""
    return A.eligible_assignments(_lookups(spark, base)).drop("site_id")


def eligible_current(spark: SparkSession, base: str) -> DataFrame:
    """The assignments whose current version is eligible, one row per id."""
    return A.eligible_assignments(_lookups(spark, base, A.latest_assignment_versions(_persons(spark, base))))


def map_roles(spark: SparkSession, base: str) -> DataFrame:
    """Source team roles, the target role each maps to, and assignment counts."""
    return A.map_roles(_persons(spark, base), tables.read(spark, base, "team_role"))


def study_staff_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per study and target role: eligible assignments, people and sites."""
    return A.study_staff_counts(eligible_people(spark, base))


def studies_without_investigator(spark: SparkSession, base: str) -> DataFrame:
    """Eligible studies without an eligible principal investigator."""
    return A.studies_without_investigator(eligible_studies(spark, base), eligible_people(spark, base))


def users_to_provision(spark: SparkSession, base: str) -> DataFrame:
    """People with eligible assignments but no target-directory account."""
    keys = directory.distinct_user_keys(tables.read(spark, base, "user_account"))
    return A.users_to_provision(eligible_people(spark, base), keys)


def site_staffing(spark: SparkSession, base: str) -> DataFrame:
    """Per site: eligible investigators, coordinators and people."""
    return A.site_staffing(eligible_people(spark, base), tables.read(spark, base, "study_site"))


def landing_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per landing month: how long assignment changes took to land."""
    shared_dir(spark)
    return A.landing_lag_stats(_persons(spark, base), _tz(spark))


def approx_landing_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per landing month: approximate lag percentiles."""
    return A.approx_landing_lag_quantiles(_persons(spark, base), _tz(spark))


def approx_distinct_staff_per_study(spark: SparkSession, base: str) -> DataFrame:
    """Per study: rows and an approximate count of distinct people."""
    return A.approx_distinct_staff_per_study(_persons(spark, base))


def approx_top_emails(spark: SparkSession, base: str) -> DataFrame:
    """The twenty e-mail addresses with the most assignments."""
    return A.top_emails(_persons(spark, base), 20)


def duplicate_assignments(spark: SparkSession, base: str) -> DataFrame:
    """People assigned more than once to one study and site under different ids."""
    return A.duplicate_assignments(_persons(spark, base))


def person_email_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """E-mail addresses shared by assignments under different person names."""
    return A.person_email_conflicts(_persons(spark, base))


def assignment_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Per assignment id: versions, change and landing spans, and states seen."""
    return A.assignment_change_history(_persons(spark, base))


def changed_assignments_since(spark: SparkSession, base: str, cursor: str = DEFAULT_CHANGE_CURSOR) -> DataFrame:
    """Assignment rows changed strictly after ``cursor``: a person-export run's slice."""
    return A.changed_since(_persons(spark, base), cursor).select("id", "study_id", "modified_date__v", "landed_at")


def assignment_current_upsert(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge landed change rows into the current-state assignment table keyed by id."""
    table_path = table_path or work_dir(spark, "assignment_current")
    return merge.merge(spark, table_path, _persons(spark, base).select(*A.PERSON_COLUMNS),
                       A.latest_assignment_versions)


def template_rows(eligible: DataFrame, security_policy: str = "", keep: tuple[str, ...] = ()) -> DataFrame:
    """Eligible assignments reshaped into the 29-column user-import template.

    Renames fetched fields to template headers, copies Email to User Name and
    Study to Study Environment, sets the constant columns (overwriting fetched
    values), then keeps exactly the template columns in template order, adding
    absent ones as null. ``keep`` names input columns to carry along behind them.
    """
    renamed = eligible.withColumnsRenamed({k: v for k, v in rules.PERSON_RENAMES.items() if k in eligible.columns})
    derived = renamed.withColumns({
        "User Name": F.col("Email"),
        "Study Environment": F.col("Study"),
        **{h: F.lit(v) for h, v in rules.TEMPLATE_CONSTANTS.items()},
        "Security Policy": F.lit(security_policy),
    })
    have = set(derived.columns)
    return derived.select(*[F.col(f"`{h}`").cast("string").alias(h) if h in have
                            else F.lit(None).cast("string").alias(h) for h in rules.TEMPLATE_HEADERS], *keep)


def person_export(spark: SparkSession, base: str, cursor: str | None = None, out_root: str | None = None,
                  security_policy: str = "") -> DataFrame:
    """Person export run: changed eligible assignments as template rows.

    Reads the flow's stored cursor (or ``cursor``), takes assignments changed
    after it, keeps eligible ones, writes them as CSV into the run's own folder
    and, after the write, stores the largest change time written as the new
    cursor. The change time is taken before the template drops it. Returns the
    rows written (read back).
    """
    out_root = out_root or work_dir(spark, "person_export")
    cursor_path = os.path.join(out_root, "_cursor")
    start = cursor or files.current_cursor(spark, cursor_path, "person_export", rules.DEFAULT_CURSOR)
    start_text = start if isinstance(start, str) else start.isoformat()
    persons = _persons(spark, base).where(F.col("modified_date__v") > cursor_literal(start))
    eligible = A.eligible_assignments(_lookups(spark, base, persons)).cache()
    mark = eligible.agg(F.max("modified_date__v").alias("m"), F.count("*").alias("n")).first()
    run_dir = os.path.join(out_root, "runs", f"from={start_text.replace(':', '')}")
    rows = template_rows(eligible, security_policy)
    if mark["n"] > 0:
        files.write_csv(rows, run_dir)
        files.append_cursor(spark, cursor_path, "person_export", None, mark["m"])
        out = files.read_csv(spark, run_dir).fillna("")
        eligible.unpersist()
        return out.toDF(*rules.TEMPLATE_HEADERS)
    eligible.unpersist()
    return rows.limit(0)


# Reference SQL (DuckDB).
_PERSON_COLS = ", ".join(A.PERSON_COLUMNS)
DISTINCT_PERSONS_SQL = f"persons AS (SELECT DISTINCT {_PERSON_COLS} FROM study_person)"
ROLE_CASE = ("CASE " + " ".join(f"WHEN {{r}} = '{k}' THEN '{v}'" for k, v in rules.ROLE_MAP.items())
             + " ELSE '' END")
LOOKUPS_SQL = f"""
lookups AS (
    SELECT p.id, p.email__clin, p.name__v, p.last_name__v, p.first_name__v, pt.name__v AS person_type,
           tr.name__v AS team_role, p.site_connect_user__v, p.study_id, l.name__v AS study_name,
           l.status__v AS study_status, c.name__v AS country, s.name__v AS site_name, p.start_date__clin,
           p.end_date__clin, p.state__v, p.previous_study_state__c, p.modified_date__v, p.site_id
    FROM persons p
    LEFT JOIN person_type pt ON pt.id = p.person_type_id
    LEFT JOIN team_role tr ON tr.id = p.team_role_id
    LEFT JOIN study_country c ON c.id = p.study_country_id
    LEFT JOIN study_site s ON s.id = p.site_id
    LEFT JOIN latest l ON l.id = p.study_id)"""
ELIGIBLE_SQL = f"""
eligible AS (
    SELECT *, {ROLE_CASE.replace('{r}', 'team_role')} AS study_role FROM lookups
    WHERE person_type IS NOT NULL AND person_type <> 'Internal' AND previous_study_state__c = 'active__c'
      AND team_role IN ({', '.join(repr(k) for k in rules.ROLE_MAP)}))"""
_BASE = f"WITH {RECORDS_SQL}, {LATEST_SQL}, {DISTINCT_PERSONS_SQL}, {LOOKUPS_SQL}, {ELIGIBLE_SQL}"

ASSIGNMENT_LOOKUPS_SQL = f"{_BASE} SELECT * EXCLUDE (site_id) FROM lookups"
ELIGIBLE_ASSIGNMENTS_SQL = f"{_BASE} SELECT * EXCLUDE (site_id) FROM eligible"
MAP_ROLES_SQL = (f"WITH {DISTINCT_PERSONS_SQL} SELECT tr.name__v AS team_role, "
                 f"{ROLE_CASE.replace('{r}', 'tr.name__v')} AS study_role, count(*) AS assignments "
                 "FROM persons p LEFT JOIN team_role tr ON tr.id = p.team_role_id GROUP BY tr.name__v")
STUDY_STAFF_COUNTS_SQL = (f"{_BASE} SELECT study_id, study_role, count(*) AS assignments, "
                          f"count(DISTINCT {sql.email_key('email__clin')}) AS people, "
                          "count(DISTINCT site_id) AS sites FROM eligible GROUP BY study_id, study_role")
STUDIES_WITHOUT_INVESTIGATOR_SQL = f"""{_BASE}
SELECT l.id, l.name__v, CAST(count(e.id) FILTER (WHERE e.study_role = '{rules.COORDINATOR_ROLE}') AS BIGINT) AS coordinators
FROM (SELECT * FROM latest WHERE {ELIGIBLE_WHERE}) l LEFT JOIN eligible e ON e.study_id = l.id
GROUP BY l.id, l.name__v
HAVING count(e.id) FILTER (WHERE e.study_role = '{rules.PRINCIPAL_INVESTIGATOR_ROLE}') = 0"""
USERS_TO_PROVISION_SQL = f"""{_BASE},
keys AS (SELECT DISTINCT system, {sql.clean('user_name__v')} AS k FROM user_account),
u AS (SELECT {sql.clean('email__clin')} AS user_key, study_id FROM eligible)
SELECT user_key, count(*) AS assignments, count(DISTINCT study_id) AS studies,
       user_key IN (SELECT k FROM keys WHERE system = 'CTMS') AS in_ctms
FROM u WHERE user_key <> '' AND user_key NOT IN (SELECT k FROM keys WHERE system = 'CDMS')
GROUP BY user_key"""
SITE_STAFFING_SQL = f"""{_BASE}
SELECT e.site_id, any_value(s.study_id) AS study_id,
       count(*) FILTER (WHERE study_role = '{rules.PRINCIPAL_INVESTIGATOR_ROLE}') AS investigators,
       count(*) FILTER (WHERE study_role = '{rules.COORDINATOR_ROLE}') AS coordinators,
       count(DISTINCT {sql.email_key('email__clin')}) AS people
FROM eligible e LEFT JOIN study_site s ON s.id = e.site_id WHERE e.site_id IS NOT NULL GROUP BY e.site_id"""
_LAGS = (f"WITH {DISTINCT_PERSONS_SQL}, lags AS (SELECT strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, "
         "CAST(floor((epoch_us(landed_at) - epoch_us(modified_date__v)) / 1000000) AS BIGINT) AS lag "
         "FROM persons WHERE modified_date__v IS NOT NULL)")
LANDING_LAG_STATS_SQL = f"""{_LAGS},
ranked AS (SELECT month, lag, row_number() OVER (PARTITION BY month ORDER BY lag) AS rn,
                  count(*) OVER (PARTITION BY month) AS n FROM lags)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE lag > {rules.LATE_LANDING_SECONDS}) AS late_rows,
       min(lag) AS min_lag, max(lag) AS max_lag, max(lag) FILTER (WHERE rn = CAST(ceil(n / 2) AS BIGINT)) AS median_lag
FROM ranked GROUP BY month"""
DUPLICATE_ASSIGNMENTS_SQL = f"""WITH {DISTINCT_PERSONS_SQL}
SELECT {sql.email_key('email__clin')} AS email_key, study_id, site_id, list_sort(list_distinct(list(id))) AS ids,
       count(*) AS rows
FROM persons WHERE {sql.email_key('email__clin')} IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT id) >= 2"""
PERSON_EMAIL_CONFLICTS_SQL = f"""WITH {DISTINCT_PERSONS_SQL}
SELECT {sql.email_key('email__clin')} AS email_key,
       list_sort(list_distinct(list(first_name__v || ' ' || last_name__v))) AS names, count(DISTINCT id) AS assignments
FROM persons WHERE {sql.email_key('email__clin')} IS NOT NULL GROUP BY 1
HAVING count(DISTINCT (first_name__v, last_name__v)) > 1"""
CHANGED_ASSIGNMENTS_SINCE_SQL = (f"WITH {DISTINCT_PERSONS_SQL} SELECT id, study_id, modified_date__v, landed_at "
                                 f"FROM persons WHERE modified_date__v > TIMESTAMPTZ '{DEFAULT_CHANGE_CURSOR}'")
APPROX_DISTINCT_STAFF_EXACT_SQL = (f"SELECT study_id, count(*) AS rows, "
                                   f"CAST(count(DISTINCT {sql.email_key('email__clin')}) AS DOUBLE) AS people_estimate "
                                   "FROM study_person GROUP BY study_id")
ASSIGNMENT_CURRENT_UPSERT_SQL = f"""
SELECT {_PERSON_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_date__v DESC NULLS LAST, landed_at DESC,
        {', '.join(c + ' DESC NULLS LAST' for c in A.PERSON_COLUMNS)}) AS rn FROM study_person) WHERE rn = 1"""
ASSIGNMENT_CHANGE_HISTORY_SQL = f"""WITH {DISTINCT_PERSONS_SQL}
SELECT id, count(*) AS rows, count(DISTINCT modified_date__v) AS versions, min(modified_date__v) AS first_modified,
       max(modified_date__v) AS last_modified, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       coalesce(list_sort(list_distinct(list(state__v) FILTER (WHERE state__v IS NOT NULL))), []) AS states
FROM persons GROUP BY id"""
