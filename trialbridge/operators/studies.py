"""Study records: current state, eligibility, organisations and partner labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.nested import organization_names, partner_label
from trialbridge.operators.ordering import previous_in_order
from trialbridge.sources.pages import LOCATOR, RECORD_COLUMNS


#: Record fields that decide on eligibility or describe an eligible study.
ELIGIBILITY_FIELDS = ("id", "name__v", "global_id__sys", "milestone_master_set__v", "status__v", "modified_date__v",
                      "connect_to_vault_cdms__v", "state__v", "external_id__v")
#: Record fields of a study's current name and status.
NAME_FIELDS = ("id", "name__v", "status__v", "modified_date__v")


def recency() -> Column:
    """Ordering of a study's records: largest change time (null lowest, as struct
    comparison orders null fields lowest), then the latest landing position."""
    return F.struct("modified_date__v", "extract_id", "page_no", "record_no")


def latest_records(records: DataFrame, with_versions: bool = False) -> DataFrame:
    """The newest record of each study id (one row per id).

    An aggregation, not a window, so a study with very many records is
    pre-reduced on the map side instead of landing whole in one task.
    """
    cols = [c for c in [*LOCATOR, *RECORD_COLUMNS] if c in records.columns]
    aggs = [F.max_by(F.struct(*cols), recency()).alias("r")]
    if with_versions:
        aggs.append(F.count("*").alias("versions"))
    out = records.groupBy("id").agg(*aggs).select("r.*", *(["versions"] if with_versions else []))
    return out


def latest_study_state(records: DataFrame) -> DataFrame:
    """Every study's newest record over all extracts, with its number of records."""
    return latest_records(records, with_versions=True).select(*LOCATOR, *RECORD_COLUMNS, "versions")


def eligible_condition(milestone_sets: Iterable[str] = rules.MILESTONE_SETS) -> Column:
    """Not yet connected to the target, in the active state, in one of the
    milestone sets and without an external id ('' is an id)."""
    return (F.coalesce(F.col("connect_to_vault_cdms__v") == F.lit(False), F.lit(False))
            & (F.col("state__v") == F.lit(rules.ELIGIBLE_STUDY_STATE))
            & F.col("milestone_master_set__v").isin(*milestone_sets)
            & F.col("external_id__v").isNull())


def eligible_studies(records: DataFrame, milestone_sets: Iterable[str] = rules.MILESTONE_SETS) -> DataFrame:
    """Studies whose current (newest) record qualifies them for creation."""
    return (latest_records(records).where(eligible_condition(milestone_sets))
            .select("id", "name__v", "global_id__sys", "milestone_master_set__v", "status__v", "modified_date__v"))


def classify_studies(records: DataFrame, keywords: Iterable[str] = rules.PARTNER_KEYWORDS) -> DataFrame:
    """Each record's embedded organisation names and the partner label they imply."""
    names = organization_names(F.col("organization_names"))
    return (records.select(*LOCATOR, "id", names.alias("organization_names"))
            .withColumn("label", partner_label(F.col("organization_names"), keywords)))


def study_organization_names(records: DataFrame, bridge: DataFrame, organizations: DataFrame,
                             keywords: Iterable[str] = rules.PARTNER_KEYWORDS) -> DataFrame:
    """Each study's organisations through the bridge table, names joined and labelled."""
    links = (bridge.select("study_id", "organization_id").distinct()
             .join(organizations.select(F.col("id").alias("organization_id"), F.col("name__v").alias("org_name")),
                   "organization_id"))
    per_study = (links.groupBy("study_id")
                 .agg(F.sort_array(F.collect_list(F.struct("organization_id", "org_name"))).alias("orgs"))
                 .select("study_id",
                         F.transform("orgs", lambda o: o["organization_id"]).alias("organization_ids"),
                         F.filter(F.transform("orgs", lambda o: o["org_name"]), lambda n: n.isNotNull()).alias("n")))
    studies = records.select(F.col("id").alias("study_id")).distinct()
    names = F.when(F.size("n") > 0, F.array_join("n", ", "))
    return (studies.join(per_study, "study_id", "left")
            .select("study_id",
                    F.coalesce("organization_ids", F.array().cast("array<bigint>")).alias("organization_ids"),
                    names.alias("names"))
            .withColumn("label", partner_label(F.col("names"), keywords, blank_when_whitespace=False)))


def study_change_history(records: DataFrame) -> DataFrame:
    """How often and over what period each study changed."""
    return (records.groupBy("id")
            .agg(F.count("*").alias("records"),
                 F.count_distinct("modified_date__v").alias("versions"),
                 F.count_distinct("extract_id").alias("extracts"),
                 F.min("modified_date__v").alias("first_modified"),
                 F.max("modified_date__v").alias("last_modified"),
                 F.array_sort(F.collect_set("name__v")).alias("names")))


def partner_study_counts(eligible: DataFrame, org_names: DataFrame) -> DataFrame:
    """Eligible studies and their distinct organisations per partner label."""
    joined = eligible.select("id").join(org_names.withColumnRenamed("study_id", "id"), "id")
    return (joined.select("id", "label", F.explode_outer("organization_ids").alias("org"))
            .groupBy("label")
            .agg(F.count_distinct("id").alias("studies"), F.count_distinct("org").alias("organizations")))


def field_changes(records: DataFrame) -> DataFrame:
    """The audit trail of studies: each field whose value differs from the study's record before.

    Records of a study follow each other by change time (null first), then by where
    they landed. Organisations are compared by their joined names. Null is a value
    of its own; text is compared exactly.
    """
    fields = [c for c in RECORD_COLUMNS if c not in ("id", "modified_date__v")]
    value = {"organization_names": organization_names(F.col("organization_names"))}
    rows = records.where(F.col("id").isNotNull()).select(
        *LOCATOR, "id", "modified_date__v", F.struct(*[value.get(c, F.col(c).cast("string")).alias(c) for c in fields]).alias("now"))
    rows = previous_in_order(rows, "id", ["modified_date__v", *LOCATOR], "now", "before")
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col("before")[c].alias("old_value"), F.col("now")[c].alias("new_value"))
                      for c in fields])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return (rows.where(F.col("before").isNotNull()).select(*LOCATOR, "id", "modified_date__v", F.inline(changed))
            .select(*LOCATOR, "field", "id", "modified_date__v", "old_value", "new_value"))
