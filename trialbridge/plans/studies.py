"""Study jobs over landed result pages: scans, page policies, current state,
eligibility, organisations, partner labels, site listings and cross-system gaps.

Each public function ``name(spark, base)`` reads the landed tables of the
folder ``base`` and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.operators import sites, studies
from trialbridge.plans import sqltext as sql
from trialbridge.sinks import files
from trialbridge.sources import pages as page_source
from trialbridge.sources import tables
from trialbridge.session import work_dir


def scan_study_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per landed study record, whatever the page status."""
    return tables.records(spark, base)


def extract_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Strict page policy: per extract, whether every page arrived cleanly."""
    return page_source.extract_completeness(tables.pages(spark, base, ("id",)))


def scan_tolerant_extract(spark: SparkSession, base: str) -> DataFrame:
    """Tolerant page policy: records before the first failed page; nothing after a session expiry."""
    return page_source.scan_tolerant_extract(tables.pages(spark, base, ("id", "name__v", "modified_date__v")))


def latest_study_state(spark: SparkSession, base: str) -> DataFrame:
    """Every study's newest landed record."""
    return studies.latest_study_state(tables.records(spark, base))


def eligible_studies(spark: SparkSession, base: str) -> DataFrame:
    """Studies whose current state makes them candidates for creation."""
    return studies.eligible_studies(tables.records(spark, base, studies.ELIGIBILITY_FIELDS, copies=True))


def classify_studies(spark: SparkSession, base: str) -> DataFrame:
    """Every landed record labelled IRT, non-IRT or unknown from its embedded organisations."""
    return studies.classify_studies(tables.records(spark, base, ("id", "organization_names")))


def _org_names(spark: SparkSession, base: str) -> DataFrame:
    return studies.study_organization_names(tables.records(spark, base, ("id",), copies=True),
                                            tables.read(spark, base, "study_organization"),
                                            tables.read(spark, base, "organization"))


def study_organization_names(spark: SparkSession, base: str) -> DataFrame:
    """Each study's organisations through the bridge table, and the label they imply."""
    return _org_names(spark, base)


def partner_study_counts(spark: SparkSession, base: str) -> DataFrame:
    """Eligible studies per partner label."""
    return studies.partner_study_counts(eligible_studies(spark, base), _org_names(spark, base))


def study_change_history(spark: SparkSession, base: str) -> DataFrame:
    """How often and over what period each study changed."""
    return studies.study_change_history(tables.records(spark, base, ("id", "name__v", "modified_date__v")))


def study_field_changes(spark: SparkSession, base: str) -> DataFrame:
    """Which fields of a study changed from one landed record to the next, with old and new value."""
    return studies.field_changes(tables.records(spark, base))


def latest_names(spark: SparkSession, base: str) -> DataFrame:
    """Every study's current name and status."""
    return studies.latest_records(tables.records(spark, base, studies.NAME_FIELDS, copies=True))


def active_name_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Names of active studies and sites in both systems, without de-duplication."""
    active = F.col("status__v") == rules.ACTIVE_STATUS
    ctms_studies = latest_names(spark, base).where(active).select(
        F.lit("CTMS").alias("system"), F.lit("study").alias("object"), F.col("name__v").alias("name"))
    ctms_sites = tables.read(spark, base, "study_site").where(active).select(
        F.lit("CTMS").alias("system"), F.lit("site").alias("object"), F.col("name__v").alias("name"))
    cdms_studies = tables.read(spark, base, "cdms_study").where(active).select(
        F.lit("CDMS").alias("system"), F.lit("study").alias("object"), F.col("name__v").alias("name"))
    return ctms_studies.unionByName(ctms_sites).unionByName(cdms_studies)


def active_sites_nested(spark: SparkSession, base: str) -> DataFrame:
    """Each active study with its active sites nested inside it."""
    return sites.active_sites_nested(latest_names(spark, base), tables.read(spark, base, "study_site"))


def study_site_listing(nested: DataFrame) -> DataFrame:
    """The nested listing as lookup-file rows: name and a JSON site-list cell."""
    cell = F.to_json(F.struct(F.transform("sites", lambda s: F.struct(s["name"].alias("name__v"))).alias("data")),
                     {"ignoreNullFields": "false"})
    return nested.select(F.col("study_name").alias("name__v"), cell.alias("sites__vr"),
                         F.size("sites").alias("site_count"))


def study_site_snapshot_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the active study-site listing as the CSV lookup file the validator
    reads, and return what was written (read back from the file)."""
    listing = study_site_listing(active_sites_nested(spark, base))
    out_dir = out_dir or work_dir(spark, "study_site_snapshot")
    files.write_csv(listing, out_dir)
    return files.read_csv(spark, out_dir).select(
        "name__v", "sites__vr", F.col("site_count").cast("int").alias("site_count"))


def invert_site_studies(spark: SparkSession, base: str) -> DataFrame:
    """Study -> sites from site-first rows, merging repeated studies."""
    return sites.invert_site_studies(latest_names(spark, base), tables.read(spark, base, "study_site"))


def site_target_gap(spark: SparkSession, base: str) -> DataFrame:
    """For studies in both systems: sites missing on either side."""
    return sites.site_target_gap(latest_names(spark, base), tables.read(spark, base, "study_site"),
                                 sites.study_site_sets(tables.read(spark, base, "cdms_study")))


def study_target_gap(spark: SparkSession, base: str) -> DataFrame:
    """Eligible studies the target lacks, and target studies unknown to the source."""
    recs = tables.records(spark, base, studies.ELIGIBILITY_FIELDS, copies=True)
    return sites.study_target_gap(studies.latest_records(recs), studies.eligible_studies(recs),
                                  sites.study_site_sets(tables.read(spark, base, "cdms_study")))


# Reference SQL (DuckDB).
_RECORD_FIELDS = ", ".join(f"r.{c}" for c in page_source.RECORD_COLUMNS)
RECORDS_SQL = f"""
records AS (
    SELECT extract_id, page_no, CAST(i - 1 AS INTEGER) AS record_no, {_RECORD_FIELDS}, fetched_at
    FROM (SELECT *, unnest(data) AS r, generate_subscripts(data, 1) AS i
          FROM (SELECT DISTINCT ON (extract_id, page_no) * FROM study_page)))"""
SCAN_STUDY_PAGES_SQL = f"WITH {RECORDS_SQL} SELECT * FROM records"

LATEST_SQL = """
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, count(*) OVER (PARTITION BY id) AS versions,
               row_number() OVER (PARTITION BY id ORDER BY modified_date__v DESC NULLS LAST,
                                  extract_id DESC, page_no DESC, record_no DESC) AS rn
        FROM records) WHERE rn = 1)"""
LATEST_STUDY_STATE_SQL = (f"WITH {RECORDS_SQL}, {LATEST_SQL} SELECT extract_id, page_no, record_no, "
                          f"{', '.join(page_source.RECORD_COLUMNS)}, versions FROM latest")

ELIGIBLE_WHERE = (f"coalesce(connect_to_vault_cdms__v = false, false) AND state__v = '{rules.ELIGIBLE_STUDY_STATE}' "
                  f"AND milestone_master_set__v IN ({', '.join(repr(m) for m in rules.MILESTONE_SETS)}) "
                  "AND external_id__v IS NULL")
ELIGIBLE_STUDIES_SQL = (f"WITH {RECORDS_SQL}, {LATEST_SQL} SELECT id, name__v, global_id__sys, "
                        f"milestone_master_set__v, status__v, modified_date__v FROM latest WHERE {ELIGIBLE_WHERE}")

PAGE_SUMMARY_SQL = """
page_summary AS (
    SELECT extract_id, page_no,
           bool_or(http_status <> 200 OR coalesce(len(errors), 0) > 0) AS bad,
           bool_and(next_page IS NULL) AS all_null, bool_and(next_page IS NOT NULL) AS all_set,
           max(coalesce(len(data), 0)) AS n,
           bool_or((http_status <> 200 OR coalesce(len(errors), 0) > 0) AND http_status = 401) AS bad401
    FROM study_page GROUP BY extract_id, page_no),
extracts AS (
    SELECT extract_id, CAST(count(*) AS INTEGER) AS page_count, CAST(sum(n) AS BIGINT) AS record_count,
           min(page_no) FILTER (WHERE bad) AS first_bad_page,
           coalesce(min(page_no) FILTER (WHERE bad) IS NULL AND min(page_no) = 1 AND max(page_no) = count(*)
                    AND arg_max(all_null, page_no) AND sum(CAST(all_set AS INT)) = count(*) - 1, false) AS complete,
           coalesce(arg_min(bad401, page_no) FILTER (WHERE bad), false) AS expired
    FROM page_summary GROUP BY extract_id)"""
EXTRACT_COMPLETENESS_SQL = (f"WITH {PAGE_SUMMARY_SQL} SELECT extract_id, page_count, record_count, "
                            "first_bad_page, complete FROM extracts")
SCAN_TOLERANT_EXTRACT_SQL = (f"WITH {RECORDS_SQL}, {PAGE_SUMMARY_SQL} "
                             "SELECT r.extract_id, r.page_no, r.record_no, r.id, r.name__v, r.modified_date__v, "
                             "e.first_bad_page IS NULL AS complete FROM records r JOIN extracts e USING (extract_id) "
                             "WHERE NOT e.expired AND (e.first_bad_page IS NULL OR r.page_no < e.first_bad_page)")

_ORG_LIST = "list_filter(list_transform(organization_names.data, lambda o: o['organization__vr.name__v']), lambda n: n IS NOT NULL)"
_LABEL = ("CASE WHEN {n} IS NULL OR " + sql.strip('{n}') + " = '' THEN '' "
          + " ".join(f"WHEN lower({{n}}) LIKE '%{k}%' THEN '{rules.IRT_LABEL}'" for k in rules.PARTNER_KEYWORDS)
          + f" ELSE '{rules.NON_IRT_LABEL}' END")
CLASSIFY_STUDIES_SQL = (f"WITH {RECORDS_SQL}, named AS (SELECT extract_id, page_no, record_no, id, "
                        f"CASE WHEN len({_ORG_LIST}) > 0 THEN array_to_string({_ORG_LIST}, ', ') END AS organization_names "
                        f"FROM records) SELECT *, {_LABEL.replace('{n}', 'organization_names')} AS label FROM named")

STUDY_ORGANIZATION_NAMES_SQL = f"""
WITH {RECORDS_SQL},
links AS (SELECT DISTINCT b.study_id, b.organization_id, o.name__v AS org_name
          FROM study_organization b JOIN organization o ON o.id = b.organization_id),
per AS (SELECT study_id, list(organization_id ORDER BY organization_id) AS organization_ids,
               string_agg(org_name, ', ' ORDER BY organization_id) AS names FROM links GROUP BY study_id),
ids AS (SELECT DISTINCT id AS study_id FROM records)
SELECT ids.study_id, coalesce(per.organization_ids, []) AS organization_ids, per.names,
       CASE WHEN per.names IS NULL THEN ''
            {" ".join(f"WHEN lower(per.names) LIKE '%{k}%' THEN '{rules.IRT_LABEL}'" for k in rules.PARTNER_KEYWORDS)}
            ELSE '{rules.NON_IRT_LABEL}' END AS label
FROM ids LEFT JOIN per USING (study_id)"""

STUDY_CHANGE_HISTORY_SQL = f"""
WITH {RECORDS_SQL}
SELECT id, count(*) AS records, count(DISTINCT modified_date__v) AS versions, count(DISTINCT extract_id) AS extracts,
       min(modified_date__v) AS first_modified, max(modified_date__v) AS last_modified,
       coalesce(list_sort(list_distinct(list(name__v) FILTER (WHERE name__v IS NOT NULL))), []) AS names
FROM records GROUP BY id"""

ACTIVE_NAME_SNAPSHOT_SQL = f"""
WITH {RECORDS_SQL}, {LATEST_SQL}
SELECT 'CTMS' AS system, 'study' AS object, name__v AS name FROM latest WHERE status__v = 'active__v'
UNION ALL SELECT 'CTMS', 'site', name__v FROM study_site WHERE status__v = 'active__v'
UNION ALL SELECT 'CDMS', 'study', name__v FROM cdms_study WHERE status__v = 'active__v'"""

ACTIVE_SITES_NESTED_SQL = f"""
WITH {RECORDS_SQL}, {LATEST_SQL},
act AS (SELECT id AS study_id, name__v AS study_name FROM latest WHERE status__v = 'active__v'),
s AS (SELECT study_id, list({{'site_id': id, 'name': name__v}} ORDER BY id) AS sites
      FROM study_site WHERE status__v = 'active__v' GROUP BY study_id)
SELECT act.study_id, act.study_name, coalesce(s.sites, []) AS sites FROM act LEFT JOIN s USING (study_id)"""

INVERT_SITE_STUDIES_SQL = f"""
WITH {RECORDS_SQL}, {LATEST_SQL},
names AS (SELECT id AS study_id, {sql.clean('name__v')} AS study FROM latest),
rows_ AS (SELECT n.study, {sql.strip('s.name__v')} AS site FROM study_site s JOIN names n USING (study_id)
          WHERE n.study <> '')
SELECT study, coalesce(list_sort(list_distinct(list(site) FILTER (WHERE site IS NOT NULL AND site <> ''))), [])
       AS sites FROM rows_ GROUP BY study"""


def _partner_counts_sql() -> str:
    return f"""
WITH {RECORDS_SQL}, {LATEST_SQL},
elig AS (SELECT id FROM latest WHERE {ELIGIBLE_WHERE}),
orgs AS ({STUDY_ORGANIZATION_NAMES_SQL.replace('WITH ' + RECORDS_SQL + ',', 'WITH')})
SELECT label, count(DISTINCT e.id) AS studies, count(DISTINCT o) AS organizations
FROM elig e JOIN orgs ON orgs.study_id = e.id LEFT JOIN unnest(orgs.organization_ids) AS t(o) ON true
GROUP BY label"""


PARTNER_STUDY_COUNTS_SQL = _partner_counts_sql()

SITE_TARGET_GAP_SQL = f"""
WITH {RECORDS_SQL}, {LATEST_SQL}, {sql.SITE_SETS_CTE},
studies AS (SELECT l.id AS study_id, ss.study, ss.sites AS target_sites
            FROM latest l JOIN site_sets ss ON ss.study = {sql.clean('l.name__v')} WHERE ss.study <> ''),
src AS (SELECT study_id, list(DISTINCT site) AS source_sites
        FROM (SELECT study_id, {sql.strip('name__v')} AS site FROM study_site WHERE status__v = 'active__v')
        WHERE site IS NOT NULL AND site <> '' GROUP BY study_id)
SELECT s.study_id, s.study,
       list_sort(list_filter(list_distinct(coalesce(src.source_sites, [])), lambda x: NOT list_contains(s.target_sites, x)))
       AS missing_in_target,
       list_sort(list_filter(list_distinct(s.target_sites), lambda x: NOT list_contains(coalesce(src.source_sites, []), x)))
       AS extra_in_target
FROM studies s LEFT JOIN src USING (study_id)"""

STUDY_TARGET_GAP_SQL = f"""
WITH {RECORDS_SQL}, {LATEST_SQL}, {sql.SITE_SETS_CTE},
keys AS (SELECT study AS name FROM site_sets WHERE study <> ''),
elig AS (SELECT {sql.clean('name__v')} AS name, id FROM latest WHERE {ELIGIBLE_WHERE})
SELECT DISTINCT 'NOT_IN_TARGET' AS gap, name, id FROM elig WHERE name <> '' AND name NOT IN (SELECT name FROM keys)
UNION ALL
SELECT DISTINCT 'ONLY_IN_TARGET', name, CAST(NULL AS BIGINT) FROM keys
WHERE name NOT IN (SELECT {sql.clean('name__v')} FROM latest)"""

_TEXT_VALUES = {"organization_names": f"CASE WHEN len({_ORG_LIST}) > 0 THEN array_to_string({_ORG_LIST}, ', ') END",
                "connect_to_vault_cdms__v": "CAST(connect_to_vault_cdms__v AS VARCHAR)"}
_CHANGING = [c for c in page_source.RECORD_COLUMNS if c not in ("id", "modified_date__v")]
STUDY_FIELD_CHANGES_SQL = f"""WITH {RECORDS_SQL},
texts AS (SELECT extract_id, page_no, record_no, id, modified_date__v,
                 [{', '.join(f"{{'field': '{c}', 'value': {_TEXT_VALUES.get(c, c)}}}" for c in _CHANGING)}] AS now
          FROM records WHERE id IS NOT NULL),
pairs AS (SELECT *, lag(now) OVER (PARTITION BY id ORDER BY modified_date__v NULLS FIRST, extract_id, page_no, record_no) AS old
          FROM texts),
fields AS (SELECT extract_id, page_no, record_no, id, modified_date__v, unnest(now) AS n, unnest(old) AS o FROM pairs WHERE old IS NOT NULL)
SELECT extract_id, page_no, record_no, n.field AS field, id, modified_date__v, o.value AS old_value, n.value AS new_value
FROM fields WHERE n.value IS DISTINCT FROM o.value"""
