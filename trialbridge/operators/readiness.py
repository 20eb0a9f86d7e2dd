"""What keeps a study from starting in the target system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.text import clean


def missing_site_counts(studies: DataFrame, study_site: DataFrame, site_sets: DataFrame) -> DataFrame:
    """Per study (``id``, ``study``): how many of its active sites the target does not list under its name."""
    own = (study_site.where(F.col("status__v") == rules.ACTIVE_STATUS)
           .select(F.col("study_id").alias("id"), clean("name__v").alias("site")).where("site != ''").distinct())
    listed = site_sets.where("study != ''").select("study", F.explode("sites").alias("site"))
    return (own.join(studies.select("id", "study"), "id").join(listed, ["study", "site"], "left_anti")
            .groupBy("id").agg(F.count("*").alias("missing_sites")))


def staff_counts(eligible: DataFrame, user_keys: DataFrame) -> DataFrame:
    """Per study: people who are investigators, and people without a target account."""
    people = (eligible.select(F.col("study_id").alias("id"), clean("email__clin").alias("user_key"),
                              (F.col("study_role") == rules.PRINCIPAL_INVESTIGATOR_ROLE).alias("leads"))
              .where("user_key != ''").groupBy("id", "user_key").agg(F.bool_or("leads").alias("leads")))
    accounts = user_keys.where(F.col("system") == "CDMS").select("user_key", F.lit(True).alias("known"))
    return people.join(accounts, "user_key", "left").groupBy("id").agg(
        F.count_if("leads").alias("investigators"), F.count_if(F.col("known").isNull()).alias("without_account"))


def study_readiness(latest: DataFrame, study_site: DataFrame, site_sets: DataFrame, outcomes: DataFrame, eligible: DataFrame,
                    user_keys: DataFrame) -> DataFrame:
    """For each active study: whether the target has it, the sites it lacks there, how its last creation request
    ended, and its eligible investigators and people without an account. Names are compared exactly."""
    studies = latest.where(F.col("status__v") == rules.ACTIVE_STATUS).select("id", clean("name__v").alias("study"))
    known = site_sets.where("study != ''").select("study", F.lit(True).alias("known"))
    last = (outcomes.where("study_master_name != ''").groupBy(F.col("study_master_name").alias("study"))
            .agg(F.max_by("outcome", F.struct("sent_at", "run_id", "row_idx")).alias("last_outcome")))

    def count(c: str) -> F.Column:
        return F.coalesce(c, F.lit(0)).cast("bigint").alias(c)

    return (studies.join(known, "study", "left").join(last, "study", "left")
            .join(missing_site_counts(studies, study_site, site_sets), "id", "left").join(staff_counts(eligible, user_keys), "id", "left")
            .select("id", "study", F.coalesce("known", F.lit(False)).alias("in_target"), count("missing_sites"), "last_outcome",
                    count("investigators"), count("without_account")))
