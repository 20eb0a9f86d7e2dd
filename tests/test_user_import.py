"""The user-import validation and its variants against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from trialbridge.plans import user_import as U

CASES = [
    ("study_site_sets", U.STUDY_SITE_SETS_SQL),
    ("user_import_validation", U.USER_IMPORT_VALIDATION_SQL),
    ("validate_alternate_key", U.VALIDATE_ALTERNATE_KEY_SQL),
    ("rejected_template_rows", U.REJECTED_TEMPLATE_ROWS_SQL),
    ("rejection_summary", U.REJECTION_SUMMARY_SQL),
    ("distinct_user_keys", U.DISTINCT_USER_KEYS_SQL),
    ("template_duplicates", U.TEMPLATE_DUPLICATES_SQL),
    ("directory_overlap", U.DIRECTORY_OVERLAP_SQL),
    ("user_directory_merge", U.USER_DIRECTORY_MERGE_SQL),
    ("check_user_exists", U.CHECK_USER_EXISTS_SQL),
    ("template_as_strings", U.TEMPLATE_AS_STRINGS_SQL),
    ("check_study_exists", U.CHECK_STUDY_EXISTS_SQL),
    ("check_sites_in_study", U.CHECK_SITES_IN_STUDY_SQL),
    ("user_directory_snapshot", U.USER_DIRECTORY_SNAPSHOT_SQL),
    ("validate_flat_lookups", U.VALIDATE_FLAT_LOOKUPS_SQL),
    ("validate_all_errors", U.VALIDATE_ALL_ERRORS_SQL),
    ("near_duplicate_user_keys", U.NEAR_DUPLICATE_USER_KEYS_SQL),
    ("decode_site_cells", U.DECODE_SITE_CELLS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(U, name)(spark, base), base, sql)


def test_missing_template_columns_read_as_blank(spark):
    from trialbridge.operators.validation import validate_first_error
    # Made-up template rows without a study or site column, and made-up lookups.
    tpl = spark.createDataFrame([("f.csv", 0, "new@x.org"), ("f.csv", 1, "old@x.org")],
                                "source_file string, row_idx long, user_name string")
    sets = spark.createDataFrame([("S1", True, ["001"])], "study string, readable boolean, sites array<string>")
    keys = spark.createDataFrame([("CDMS", "old@x.org")], "system string, user_key string")
    got = {r.row_idx: (r.study, r.error_code) for r in validate_first_error(tpl, sets, keys).collect()}
    assert got == {0: ("", "UNKNOWN_STUDY"), 1: ("", "UNKNOWN_STUDY")}


def test_validation_writes_error_report(spark, small, scratch):
    from tests.oracle import rows_of_spark
    from trialbridge.sinks import files

    report = os.path.join(scratch, "report")
    verdicts = U.user_import_validation(spark, small, report_dir=report)
    written = files.read_csv(spark, report).fillna("")
    rejected = U.rejected_template_rows(spark, small)
    expected = rejected.select(*[rejected[c].cast("string").alias(c) for c in rejected.columns]).fillna("")
    assert rows_of_spark(written) == rows_of_spark(expected)
    assert verdicts.where("error_code IS NOT NULL").count() == written.count()


def test_directory_without_user_names_holds_no_keys(spark):
    from trialbridge.operators.directory import distinct_user_keys
    from trialbridge.operators.validation import check_user_exists
    # A made-up directory extract that lacks the user-name column.
    directory = spark.createDataFrame([("CDMS", "a@x.org")], "system string, user_email__v string")
    tpl = spark.createDataFrame([("f.csv", 0, "a@x.org")], "source_file string, row_idx long, user_name string")
    assert distinct_user_keys(directory).count() == 0
    assert [r.status for r in check_user_exists(tpl, distinct_user_keys(directory)).collect()] == ["NONE"]
