"""Study jobs over landed pages against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from trialbridge.plans import studies as S

CASES = [
    ("scan_study_pages", S.SCAN_STUDY_PAGES_SQL),
    ("extract_completeness", S.EXTRACT_COMPLETENESS_SQL),
    ("scan_tolerant_extract", S.SCAN_TOLERANT_EXTRACT_SQL),
    ("latest_study_state", S.LATEST_STUDY_STATE_SQL),
    ("eligible_studies", S.ELIGIBLE_STUDIES_SQL),
    ("classify_studies", S.CLASSIFY_STUDIES_SQL),
    ("study_organization_names", S.STUDY_ORGANIZATION_NAMES_SQL),
    ("partner_study_counts", S.PARTNER_STUDY_COUNTS_SQL),
    ("study_change_history", S.STUDY_CHANGE_HISTORY_SQL),
    ("active_name_snapshot", S.ACTIVE_NAME_SNAPSHOT_SQL),
    ("active_sites_nested", S.ACTIVE_SITES_NESTED_SQL),
    ("invert_site_studies", S.INVERT_SITE_STUDIES_SQL),
    ("site_target_gap", S.SITE_TARGET_GAP_SQL),
    ("study_target_gap", S.STUDY_TARGET_GAP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(S, name)(spark, base), base, sql)
