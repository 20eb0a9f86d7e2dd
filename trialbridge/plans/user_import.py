"""User import: template files validated against the target's studies and sites
and both user directories, gated per file, then packed into bounded requests.

Each public function of the form ``name(spark, base)`` reads the landed tables
of the folder ``base`` and returns one result DataFrame.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.operators import directory, sites, validation
from trialbridge.plans import sqltext as sql
from trialbridge.sinks import delivery, payloads
from trialbridge.session import shared_dir, stored, work_dir
from trialbridge.sinks import files, merge
from trialbridge.sources import tables
from trialbridge.sources.csv import read_csv_strings, template_from_csv


def _lookups(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    cdms_study = tables.read(spark, base, "cdms_study")
    user_account = tables.read(spark, base, "user_account")
    return cdms_study, sites.study_site_sets(cdms_study), directory.distinct_user_keys(user_account)


def template_as_strings(spark: SparkSession, base: str) -> DataFrame:
    """Template rows with every value as text and missing cells as ''."""
    return tables.template_as_strings(tables.template(spark, base))


def study_site_sets(spark: SparkSession, base: str) -> DataFrame:
    """Target study name -> its set of site names (last snapshot row wins)."""
    return sites.study_site_sets(tables.read(spark, base, "cdms_study"))


def decode_site_cells(spark: SparkSession, base: str) -> DataFrame:
    """Target snapshot rows with their nested site cells decoded and flagged."""
    return sites.decode_site_cells(tables.read(spark, base, "cdms_study"))


def distinct_user_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cleaned user names per directory."""
    return directory.distinct_user_keys(tables.read(spark, base, "user_account"))


def user_directory_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """User name and e-mail of every account of both directories."""
    return directory.user_directory_snapshot(tables.read(spark, base, "user_account"))


def directory_overlap(spark: SparkSession, base: str) -> DataFrame:
    """User names per directory membership, with letter-case variants flagged."""
    return directory.directory_overlap(tables.read(spark, base, "user_account"))


def user_directory_merge(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge directory rows into a persistent table of accounts, the latest
    snapshot of each counting, and return the current account per system and
    user key. Merging the same snapshot twice changes nothing."""
    table_path = table_path or work_dir(spark, "user_directory")
    merged = merge.merge(spark, table_path, directory.directory_entries(tables.read(spark, base, "user_account")),
                         directory.latest_account_snapshots)
    return directory.pick_current_account(merged).drop("snapshot_at")


def near_duplicate_user_keys(spark: SparkSession, base: str) -> DataFrame:
    """Directory user names one letter-case change or one edit apart."""
    shared_dir(spark)
    return directory.near_duplicate_user_keys(directory.distinct_user_keys(tables.read(spark, base, "user_account")))


def person_identity_components(spark: SparkSession, base: str) -> DataFrame:
    """E-mail and user-name keys grouped into people by transitive links."""
    return directory.person_identity_components(
        spark, tables.read(spark, base, "user_account"), tables.read(spark, base, "study_person"))


def check_study_exists(spark: SparkSession, base: str) -> DataFrame:
    """For each template row, whether its study exists in the target."""
    _, site_sets, _ = _lookups(spark, base)
    return validation.check_study_exists(tables.template(spark, base), site_sets)


def check_sites_in_study(spark: SparkSession, base: str) -> DataFrame:
    """For rows of a known study, the requested sites that study lacks."""
    _, site_sets, _ = _lookups(spark, base)
    return validation.check_sites_in_study(tables.template(spark, base), site_sets)


def check_user_exists(spark: SparkSession, base: str) -> DataFrame:
    """For each template row, which directories already hold its user."""
    _, _, keys = _lookups(spark, base)
    return validation.check_user_exists(tables.template(spark, base), keys)


def _verdicts(spark: SparkSession, base: str, user_col: str = "user_name") -> DataFrame:
    _, site_sets, keys = _lookups(spark, base)
    return validation.validate_first_error(tables.template(spark, base), site_sets, keys, user_col)


def user_import_validation(spark: SparkSession, base: str, user_col: str = "user_name",
                           report_dir: str | None = None) -> DataFrame:
    """A verdict for every template row: accepted, or the first failed check.

    The rejected rows and their messages are also written as a CSV error report
    (to ``report_dir``, or a new folder below the shared folder).
    """
    verdicts = stored(_verdicts(spark, base, user_col), work_dir(spark, "verdicts"))
    files.write_csv(validation.rejected_rows(verdicts), report_dir or work_dir(spark, "error_report"))
    return verdicts


def csv_template_validation(spark: SparkSession, base: str, template: str | None = None) -> DataFrame:
    """A verdict for every row of user-import CSV files, checked against CSV lookup files.

    The folder ``base`` holds the lookups ``cdms_study_site_list.csv`` (study
    name and site-list cell), ``cdms_user_list.csv`` and ``ctms_user_list.csv``,
    and, unless ``template`` names another file or folder, ``import_template.csv``.
    """
    rows = template_from_csv(read_csv_strings(spark, template or os.path.join(base, "import_template.csv")))
    return _file_verdicts(spark, rows, os.path.join(base, "cdms_study_site_list.csv"),
                          {s: os.path.join(base, f"{s.lower()}_user_list.csv") for s in rules.SYSTEMS})


def _file_verdicts(spark: SparkSession, rows: DataFrame, studies: str, users: dict[str, str]) -> DataFrame:
    lookup = read_csv_strings(spark, studies).withColumnRenamed("source_file", "snapshot_id")
    accounts = [read_csv_strings(spark, path).select(F.lit(system).alias("system"), "user_name__v")
                for system, path in users.items()]
    return validation.validate_first_error(rows, sites.study_site_sets(lookup),
                                           directory.distinct_user_keys(functools.reduce(DataFrame.unionByName, accounts)))


def import_user_files(spark: SparkSession, template: str, studies: str, users: dict[str, str], send: delivery.Sender,
                      out_root: str, batch_size: int = payloads.DEFAULT_BATCH, partitions: int | None = None) -> DataFrame:
    """Validates user-import CSV files against CSV lookups and sends the files without errors.

    ``template`` and ``studies`` (study names and site-list cells; the last row of
    a name counts) are files or folders, ``users`` names such a path for each
    system. Below ``out_root`` the job leaves the verdict of every row, an error
    report as CSV and the answer to every batch. One rejected row withholds its
    whole file. A rerun sends only batches that have no recorded success.

    Returns a row per data row: ``source_file`` (its path), ``position`` (from 0),
    ``error_code``, ``missing_sites``, ``message``, and the ``batch_no`` it was sent in,
    null if its file was withheld.
    """
    rows = template_from_csv(read_csv_strings(spark, template))
    path = os.path.join(out_root, "verdicts")
    _file_verdicts(spark, rows, studies, users).write.mode("overwrite").parquet(path)
    verdicts = spark.read.parquet(path)
    rejected = validation.rejected_rows(verdicts)
    files.write_csv(rejected, os.path.join(out_root, "error_report"))
    withheld = rejected.select("source_file").distinct()
    batches = payloads.user_import_batches(rows.join(withheld, "source_file", "left_anti"), batch_size)
    requests = batches.select(delivery.request_id("source_file", "batch_no", "payload").alias("request_id"), "source_file",
                              "batch_no", "row_count", F.col("payload").alias("body"))
    delivery.deliver_once(spark, requests, send, os.path.join(out_root, "responses"), partitions)
    batch = F.when(F.col("withheld").isNull(), F.floor(F.col("row_idx") / batch_size).cast("int"))
    return verdicts.join(withheld.withColumn("withheld", F.lit(True)), "source_file", "left").select(
        "source_file", F.col("row_idx").alias("position"), "error_code", "missing_sites", "message", batch.alias("batch_no"))


def rejected_template_rows(spark: SparkSession, base: str) -> DataFrame:
    """The rejected template rows and why: the validator's error report."""
    return validation.rejected_rows(_verdicts(spark, base))


def rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per file, rows per verdict and whether the file can be released."""
    return validation.rejection_summary(_verdicts(spark, base))


def validate_alternate_key(spark: SparkSession, base: str) -> DataFrame:
    """The validation keyed on the template's last name instead of the user name."""
    return _verdicts(spark, base, user_col="last_name")


def validate_flat_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Older validation against independent flat study and site lists."""
    cdms_study, site_sets, keys = _lookups(spark, base)
    return validation.validate_flat_lookups(tables.template(spark, base), cdms_study, site_sets, keys)


def validate_all_errors(spark: SparkSession, base: str) -> DataFrame:
    """Older validation reporting every failed rule of each row."""
    cdms_study, site_sets, keys = _lookups(spark, base)
    return validation.validate_all_errors(tables.template(spark, base), cdms_study, site_sets, keys)


def template_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Repeated user requests inside one template file."""
    return validation.template_duplicates(tables.template(spark, base))


def _released_rows(spark: SparkSession, base: str, withheld_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows of files that passed the all-or-nothing gate, withheld files and why).

    Every row of a file is checked before any of its rows is released; the
    withheld files are recorded (to ``withheld_dir`` or below the shared folder).
    """
    shared_dir(spark)
    template = tables.template(spark, base)
    rows, withheld = payloads.release_gate(template, _verdicts(spark, base))
    withheld.write.mode("overwrite").parquet(withheld_dir or work_dir(spark, "withheld_files"))
    return rows, withheld


def user_import_release(spark: SparkSession, base: str, batch_size: int = payloads.DEFAULT_BATCH) -> DataFrame:
    """Bulk user-import request bodies of the released files, ``batch_size`` rows each."""
    rows, _ = _released_rows(spark, base)
    return payloads.user_import_batches(rows, batch_size)


def user_import_csv_chunks(spark: SparkSession, base: str, chunk_size: int = payloads.DEFAULT_CHUNK) -> DataFrame:
    """Released files cut into CSV upload bodies of ``chunk_size`` rows, each with the header."""
    rows, _ = _released_rows(spark, base)
    return payloads.csv_chunks(rows, chunk_size)


def withheld_template_files(spark: SparkSession, base: str) -> DataFrame:
    """The gate's audit record: each template file it withheld, its row count,
    how many rows were rejected and why."""
    _, withheld = _released_rows(spark, base)
    return withheld.select("source_file", "rows", "rejected_rows", "reason")


# Reference SQL (DuckDB) stating what the validation returns.
_SITE_SETS_SQL = sql.SITE_SETS_CTE

STUDY_SITE_SETS_SQL = f"WITH {_SITE_SETS_SQL} SELECT study, readable, sites FROM site_sets"

_VERDICTS_SQL = f"""
tpl AS (SELECT source_file, row_idx, {sql.clean('{user}')} AS u, {sql.clean('study')} AS s,
               {sql.clean('site_access')} AS sa FROM import_template),
user_keys AS (SELECT DISTINCT system, {sql.clean('user_name__v')} AS k FROM user_account),
flags AS (SELECT k, bool_or(system = 'CDMS') AS c, bool_or(system = 'CTMS') AS m FROM user_keys GROUP BY k),
joined AS (
    SELECT tpl.*, (ss.study IS NOT NULL AND tpl.s <> '') AS known, ss.sites,
           CASE WHEN sa = '' THEN [] ELSE string_split(sa, ',') END AS toks,
           coalesce(f.c, false) AS c, coalesce(f.m, false) AS m
    FROM tpl LEFT JOIN site_sets ss ON ss.study = tpl.s LEFT JOIN flags f ON f.k = tpl.u),
checked AS (
    SELECT *, CASE WHEN known THEN list_filter(toks, lambda x: {sql.strip('x')} <> ''
                   AND NOT coalesce(list_contains(sites, {sql.strip('x')}), false)) ELSE [] END AS miss
    FROM joined),
coded AS (
    SELECT *, CASE WHEN NOT known THEN 'UNKNOWN_STUDY' WHEN len(miss) > 0 THEN 'UNKNOWN_SITE'
                   WHEN c AND m THEN 'EXISTS_BOTH' WHEN c THEN 'EXISTS_CDMS' WHEN m THEN 'EXISTS_CTMS' END AS code
    FROM checked),
verdicts AS (
    SELECT source_file, row_idx, row_idx + 2 AS row_number, u AS user_name, s AS study, code AS error_code,
           CASE WHEN code = 'UNKNOWN_SITE' THEN miss ELSE [] END AS missing_sites,
           CASE code
             WHEN 'UNKNOWN_STUDY' THEN 'Row ' || (row_idx + 2) || ': Study ''' || s || ''' does not exist for user ''' || u || '''.'
             WHEN 'UNKNOWN_SITE' THEN 'Row ' || (row_idx + 2) || ': Site(s) ['
                  || array_to_string(list_transform(miss, lambda x: '''' || x || ''''), ', ')
                  || '] do not exist for study ''' || s || ''' and user ''' || u || '''.'
             WHEN 'EXISTS_BOTH' THEN 'Row ' || (row_idx + 2) || ': User ''' || u || ''' already exists in BOTH CDMS and CTMS.'
             WHEN 'EXISTS_CDMS' THEN 'Row ' || (row_idx + 2) || ': User ''' || u || ''' already exists in CDMS.'
             WHEN 'EXISTS_CTMS' THEN 'Row ' || (row_idx + 2) || ': User ''' || u || ''' already exists in CTMS.'
           END AS message
    FROM coded)"""

USER_IMPORT_VALIDATION_SQL = f"WITH {_SITE_SETS_SQL}, {_VERDICTS_SQL.replace('{user}', 'user_name')} SELECT * FROM verdicts"
VALIDATE_ALTERNATE_KEY_SQL = f"WITH {_SITE_SETS_SQL}, {_VERDICTS_SQL.replace('{user}', 'last_name')} SELECT * FROM verdicts"
REJECTED_TEMPLATE_ROWS_SQL = (f"WITH {_SITE_SETS_SQL}, {_VERDICTS_SQL.replace('{user}', 'user_name')} "
                              "SELECT source_file, row_idx, row_number, user_name, study, error_code, message "
                              "FROM verdicts WHERE error_code IS NOT NULL")
REJECTION_SUMMARY_SQL = (f"WITH {_SITE_SETS_SQL}, {_VERDICTS_SQL.replace('{user}', 'user_name')}, "
                         "counts AS (SELECT source_file, coalesce(error_code, 'VALID') AS verdict, count(*) AS rows "
                         "FROM verdicts GROUP BY ALL) "
                         "SELECT source_file, verdict, rows, bool_and(verdict = 'VALID') OVER (PARTITION BY source_file)"
                         " AS releasable FROM counts")

DISTINCT_USER_KEYS_SQL = f"SELECT DISTINCT system, {sql.clean('user_name__v')} AS user_key FROM user_account"

TEMPLATE_DUPLICATES_SQL = f"""
SELECT source_file, u AS user_name, s AS study, sa AS site_access, list_sort(list(row_idx)) AS row_idxs
FROM (SELECT source_file, row_idx, {sql.clean('user_name')} AS u, {sql.clean('study')} AS s,
             {sql.clean('site_access')} AS sa FROM import_template)
GROUP BY source_file, u, s, sa HAVING count(*) >= 2"""

DIRECTORY_OVERLAP_SQL = f"""
WITH k AS (SELECT system, {sql.clean('user_name__v')} AS user_key FROM user_account),
per AS (SELECT user_key, bool_or(system = 'CDMS') AS in_cdms, bool_or(system = 'CTMS') AS in_ctms,
               count(*) AS accounts FROM k GROUP BY user_key),
low AS (SELECT lower(user_key) AS lk, bool_or(in_cdms) AS lc, bool_or(in_ctms) AS lm FROM per GROUP BY 1)
SELECT user_key, in_cdms, in_ctms, accounts,
       (in_cdms AND NOT in_ctms AND lm) OR (in_ctms AND NOT in_cdms AND lc) AS case_variant
FROM per JOIN low ON low.lk = lower(per.user_key)"""

USER_DIRECTORY_MERGE_SQL = f"""
SELECT system, user_key, id, user_email__v, status__v, accounts
FROM (SELECT system, user_key, id, user_email__v, status__v, count(*) OVER w AS accounts,
             row_number() OVER (w ORDER BY snapshot_at DESC, id DESC) AS rn
      FROM (SELECT *, {sql.clean('user_name__v')} AS user_key FROM user_account)
      WINDOW w AS (PARTITION BY system, user_key))
WHERE rn = 1"""

CHECK_USER_EXISTS_SQL = f"""
WITH keys AS (SELECT DISTINCT system, {sql.clean('user_name__v')} AS k FROM user_account),
f AS (SELECT k, bool_or(system = 'CDMS') AS c, bool_or(system = 'CTMS') AS m FROM keys GROUP BY k),
t AS (SELECT source_file, row_idx, {sql.clean('user_name')} AS user_key FROM import_template)
SELECT source_file, row_idx, user_key, coalesce(c, false) AS in_cdms, coalesce(m, false) AS in_ctms,
       CASE WHEN c AND m THEN 'BOTH' WHEN c THEN 'CDMS' WHEN m THEN 'CTMS' ELSE 'NONE' END AS status
FROM t LEFT JOIN f ON f.k = t.user_key"""

TEMPLATE_AS_STRINGS_SQL = ("SELECT source_file, row_idx, "
                           + ", ".join(f"coalesce({c}, '') AS {c}" for c in rules.TEMPLATE_COLUMNS)
                           + " FROM import_template")

CHECK_STUDY_EXISTS_SQL = f"""WITH {_SITE_SETS_SQL}
SELECT source_file, row_idx, s AS study, s <> '' AND s IN (SELECT study FROM site_sets) AS study_exists
FROM (SELECT source_file, row_idx, {sql.clean('study')} AS s FROM import_template)"""

CHECK_SITES_IN_STUDY_SQL = f"""WITH {_SITE_SETS_SQL}
SELECT t.source_file, t.row_idx, t.s AS study,
       list_filter(CASE WHEN t.sa = '' THEN [] ELSE string_split(t.sa, ',') END,
                   lambda x: {sql.strip('x')} <> '' AND NOT coalesce(list_contains(ss.sites, {sql.strip('x')}), false))
       AS missing_sites
FROM (SELECT source_file, row_idx, {sql.clean('study')} AS s, {sql.clean('site_access')} AS sa FROM import_template) t
JOIN site_sets ss ON ss.study = t.s WHERE t.s <> ''"""

USER_DIRECTORY_SNAPSHOT_SQL = "SELECT system, user_name__v, user_email__v FROM user_account"

_FLAT_SQL = f"""{_SITE_SETS_SQL},
flat_studies AS (SELECT DISTINCT {sql.clean('name__v')} AS study FROM cdms_study WHERE status__v = 'active__v'),
flat_sites AS (SELECT coalesce(list(DISTINCT site), []) AS fs FROM (SELECT unnest(sites) AS site FROM site_sets)),
tpl AS (SELECT source_file, row_idx, {sql.clean('user_name')} AS u, {sql.clean('study')} AS s,
               {sql.clean('site_access')} AS sa FROM import_template),
user_keys AS (SELECT DISTINCT system, {sql.clean('user_name__v')} AS k FROM user_account),
flags AS (SELECT k, bool_or(system = 'CDMS') AS c, bool_or(system = 'CTMS') AS m FROM user_keys GROUP BY k),
checked AS (
    SELECT tpl.*, (s <> '' AND s NOT IN (SELECT study FROM flat_studies)) AS bad_study,
           list_filter(CASE WHEN sa = '' THEN [] ELSE string_split(sa, ',') END,
                       lambda x: {sql.strip('x')} <> '' AND NOT list_contains(fs, {sql.strip('x')})) AS miss,
           coalesce(f.c, false) AS c, coalesce(f.m, false) AS m
    FROM tpl CROSS JOIN flat_sites LEFT JOIN flags f ON f.k = tpl.u),
rules_ AS (
    SELECT *, CASE WHEN c AND m THEN 'EXISTS_BOTH' WHEN c THEN 'EXISTS_CDMS' WHEN m THEN 'EXISTS_CTMS' END AS ucode
    FROM checked)"""


def _flat_message(code: str) -> str:
    return f"""CASE {code}
             WHEN 'UNKNOWN_STUDY' THEN 'Row ' || (row_idx + 2) || ': Study ''' || s || ''' does not exist for user ''' || u || '''.'
             WHEN 'UNKNOWN_SITE' THEN 'Row ' || (row_idx + 2) || ': Site(s) ['
                  || array_to_string(list_transform(miss, lambda x: '''' || x || ''''), ', ')
                  || '] do not exist for user ''' || u || '''.'
             WHEN 'EXISTS_BOTH' THEN 'Row ' || (row_idx + 2) || ': User ''' || u || ''' already exists in BOTH CDMS and CTMS.'
             WHEN 'EXISTS_CDMS' THEN 'Row ' || (row_idx + 2) || ': User ''' || u || ''' already exists in CDMS.'
             WHEN 'EXISTS_CTMS' THEN 'Row ' || (row_idx + 2) || ': User ''' || u || ''' already exists in CTMS.'
           END"""


VALIDATE_FLAT_LOOKUPS_SQL = f"""WITH {_FLAT_SQL},
coded AS (SELECT *, CASE WHEN bad_study THEN 'UNKNOWN_STUDY' WHEN len(miss) > 0 THEN 'UNKNOWN_SITE' ELSE ucode END AS code
          FROM rules_)
SELECT source_file, row_idx, row_idx + 2 AS row_number, u AS user_name, s AS study, code AS error_code,
       CASE WHEN code = 'UNKNOWN_SITE' THEN miss ELSE [] END AS missing_sites, {_flat_message('code')} AS message
FROM coded"""

VALIDATE_ALL_ERRORS_SQL = f"""WITH {_FLAT_SQL},
failures AS (
    SELECT *, 1 AS rule_no, 'UNKNOWN_STUDY' AS code FROM rules_ WHERE bad_study
    UNION ALL SELECT *, 2, 'UNKNOWN_SITE' FROM rules_ WHERE len(miss) > 0
    UNION ALL SELECT *, 3, ucode FROM rules_ WHERE ucode IS NOT NULL)
SELECT source_file, row_idx, rule_no, row_idx + 2 AS row_number, u AS user_name, s AS study, code AS error_code,
       CASE WHEN code = 'UNKNOWN_SITE' THEN miss ELSE [] END AS missing_sites, {_flat_message('code')} AS message
FROM failures"""

NEAR_DUPLICATE_USER_KEYS_SQL = f"""
WITH keys AS (SELECT user_key, list(DISTINCT system) AS systems, lower(user_key) AS lk
              FROM (SELECT DISTINCT system, {sql.clean('user_name__v')} AS user_key FROM user_account)
              WHERE user_key <> '' GROUP BY user_key)
SELECT a.user_key AS key_a, b.user_key AS key_b, CAST(CASE WHEN a.lk = b.lk THEN 0 ELSE 1 END AS INTEGER) AS distance,
       len(list_intersect(a.systems, b.systems)) > 0 AS same_system
FROM keys a JOIN keys b ON a.user_key < b.user_key
WHERE a.lk = b.lk OR (abs(length(a.lk) - length(b.lk)) <= 1 AND levenshtein(a.lk, b.lk) = 1)"""

DECODE_SITE_CELLS_SQL = f"""
SELECT snapshot_id, row_idx, name__v, readable,
       CASE WHEN readable THEN json_extract_string(j, '$.data[*].name__v') ELSE [] END AS site_names
FROM (SELECT snapshot_id, row_idx, name__v, j,
             CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.data') = 'ARRAY', false)
                  ELSE false END AS readable
      FROM (SELECT *, {sql.literal_json('sites__vr')} AS j FROM cdms_study))"""


def import_users(spark: SparkSession, base: str, send, out_root: str, batch_size: int = payloads.DEFAULT_BATCH,
                 partitions: int | None = None) -> DataFrame:
    """The whole import flow: validate every template row (error report), hold
    back files with any rejected row (withheld record), pack the released rows
    into bounded bulk bodies and deliver them from the executors with ``send``.
    Returns one stored response per batch."""
    shared_dir(spark)
    verdicts = _verdicts(spark, base)
    files.write_csv(validation.rejected_rows(verdicts), os.path.join(out_root, "error_report"))
    rows, withheld = payloads.release_gate(tables.template(spark, base), verdicts)
    withheld.write.mode("overwrite").parquet(os.path.join(out_root, "withheld"))
    batches = payloads.user_import_batches(rows, batch_size)
    requests = batches.select(delivery.request_id("source_file", "batch_no", "payload").alias("request_id"), "source_file",
                              "batch_no", "row_count", F.col("payload").alias("body"))
    responses = delivery.deliver_once(spark, requests, send, os.path.join(out_root, "responses"), partitions)
    return requests.drop("body").join(responses, "request_id")

WITHHELD_TEMPLATE_FILES_SQL = (f"WITH {_SITE_SETS_SQL}, {_VERDICTS_SQL.replace('{user}', 'user_name')} "
                               "SELECT source_file, sum(n)::bigint AS rows, sum(n) FILTER (error_code IS NOT NULL)::bigint AS rejected_rows, "
                               "string_agg(error_code || ': ' || n, ', ' ORDER BY error_code) AS reason FROM "
                               "(SELECT source_file, error_code, count(*) AS n FROM verdicts GROUP BY ALL) GROUP BY source_file "
                               "HAVING count(error_code) > 0")
