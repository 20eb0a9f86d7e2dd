"""Plan properties: work stays in the JVM, and results do not depend on partitioning."""

from __future__ import annotations

import os

import pytest

from tests.oracle import rows_of_spark
from trialbridge.plans import assignments, study_create, study_sync, user_import

JVM_ONLY = [
    (user_import.rejected_template_rows, "user_import"),
    (user_import.validate_all_errors, "user_import"),
    (user_import.user_import_release, "user_import"),
    (study_sync.study_cursor_replay, "study_sync"),
    (assignments.eligible_assignments, "assignments"),
    (assignments.landing_lag_stats, "assignments"),
    (study_create.study_create_reconcile, "study_create"),
]


@pytest.mark.parametrize("job", [j for j, _ in JVM_ONLY], ids=[j.__name__ for j, _ in JVM_ONLY])
def test_no_python_in_plan(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [user_import.user_import_validation, assignments.study_staff_counts,
                                 study_sync.run_row_counts], ids=lambda j: j.__name__)
def test_same_result_for_any_partitioning(spark, small, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(job(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(job(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_template_row_gets_one_verdict(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    verdicts = user_import.user_import_validation(spark, base)
    keys = [(r.source_file, r.row_idx) for r in verdicts.select("source_file", "row_idx").collect()]
    assert len(keys) == len(set(keys)) == spark.read.parquet(os.path.join(base, "import_template.parquet")).count()
