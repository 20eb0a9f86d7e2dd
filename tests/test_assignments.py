"""Assignment jobs against their reference SQL, and the approximate ones against exact values."""

from __future__ import annotations

import math
import os

import pytest

from tests.oracle import assert_same, duck
from trialbridge.operators import assignments as A
from trialbridge.plans import assignments as P

CASES = [
    ("assignment_lookups", P.ASSIGNMENT_LOOKUPS_SQL),
    ("eligible_assignments", P.ELIGIBLE_ASSIGNMENTS_SQL),
    ("map_roles", P.MAP_ROLES_SQL),
    ("study_staff_counts", P.STUDY_STAFF_COUNTS_SQL),
    ("studies_without_investigator", P.STUDIES_WITHOUT_INVESTIGATOR_SQL),
    ("users_to_provision", P.USERS_TO_PROVISION_SQL),
    ("site_staffing", P.SITE_STAFFING_SQL),
    ("landing_lag_stats", P.LANDING_LAG_STATS_SQL),
    ("duplicate_assignments", P.DUPLICATE_ASSIGNMENTS_SQL),
    ("person_email_conflicts", P.PERSON_EMAIL_CONFLICTS_SQL),
    ("changed_assignments_since", P.CHANGED_ASSIGNMENTS_SINCE_SQL),
    ("assignment_current_upsert", P.ASSIGNMENT_CURRENT_UPSERT_SQL),
    ("assignment_change_history", P.ASSIGNMENT_CHANGE_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(P, name)(spark, base), base, sql)


def test_distinct_staff_estimate_within_five_percent(spark, medium):
    got = {r.study_id: (r.rows, r.people_estimate) for r in P.approx_distinct_staff_per_study(spark, medium).collect()}
    exact = duck(medium, P.APPROX_DISTINCT_STAFF_EXACT_SQL)
    assert len(got) == len(exact)
    for r in exact.itertuples():
        rows, est = got[r.study_id if not (isinstance(r.study_id, float) and math.isnan(r.study_id)) else None]
        assert rows == r.rows
        assert abs(est - r.people_estimate) <= 0.05 * r.people_estimate


def test_lag_quantiles_close_to_exact(spark, medium):
    lags = duck(medium, P._LAGS + " SELECT month, lag FROM lags")
    got = {r.month: r for r in P.approx_landing_lag_quantiles(spark, medium).collect()}
    for month, grp in lags.groupby("month"):
        values = sorted(grp["lag"].tolist())
        n = len(values)
        row = got[month]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = values[math.ceil(q * n) - 1]
            assert abs(v - exact) <= 0.1 * max(abs(exact), 1)


def test_top_emails_are_the_heaviest(spark, medium):
    exact = duck(medium, f"WITH {P.DISTINCT_PERSONS_SQL} SELECT {P.sql.email_key('email__clin')} AS k, count(*) AS n "
                         "FROM persons GROUP BY 1 HAVING k IS NOT NULL ORDER BY n DESC")
    counts = dict(zip(exact.k, exact.n))
    total = int(exact.n.sum())
    got = P.approx_top_emails(spark, medium).collect()
    assert len(got) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[19]
    keys = {r.email_key for r in got}
    for k, n in counts.items():
        if n > twentieth + 0.01 * total:
            assert k in keys
    for r in got:
        assert counts[r.email_key] >= twentieth - 0.01 * total
        assert abs(r.count_estimate - counts[r.email_key]) <= 0.01 * total


def test_landing_months_do_not_depend_on_session_time_zone(spark, small):
    from tests.oracle import rows_of_spark
    utc = rows_of_spark(P.landing_lag_stats(spark, small))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = rows_of_spark(P.landing_lag_stats(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == utc


def test_latest_versions_are_shuffled_once(spark, small, capsys):
    """Picking each assignment's newest version and counting copies once both work by id: one shuffle of whole rows is enough."""
    persons = spark.read.parquet(os.path.join(small, "study_person.parquet"))
    A.distinct_rows(A.latest_assignment_versions(persons)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
