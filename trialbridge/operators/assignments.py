"""Site-staff assignments: lookups, eligibility, role mapping and statistics.

Assignments are landed change rows; one study may hold a large share of them,
so per-study work is written as aggregations (map-side pre-reduced) rather
than windows, and joins to studies and sites are left to adaptive execution
(broadcast when small at run time, split when skewed).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.text import email_key, strip_ws
from trialbridge.operators.ordering import kth_smallest
from trialbridge.session import shared_dir

PERSON_COLUMNS = ["id", "email__clin", "name__v", "last_name__v", "first_name__v", "person_type_id", "team_role_id",
                  "site_connect_user__v", "study_id", "study_country_id", "site_id", "start_date__clin",
                  "end_date__clin", "state__v", "previous_study_state__c", "modified_date__v", "landed_at"]

LOOKUP_COLUMNS = ["id", "email__clin", "name__v", "last_name__v", "first_name__v", "person_type", "team_role",
                  "site_connect_user__v", "study_id", "study_name", "study_status", "country", "site_name",
                  "start_date__clin", "end_date__clin", "state__v", "previous_study_state__c", "modified_date__v"]


def distinct_rows(study_person: DataFrame) -> DataFrame:
    """Landed change rows with exact re-landed copies counted once."""
    return study_person.select(*PERSON_COLUMNS).dropDuplicates()


def study_role(team_role: Column, role_map: Mapping[str, str] = rules.ROLE_MAP) -> Column:
    """Target study role of a source team role (exact match); '' otherwise."""
    pairs = [x for k, v in role_map.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.when(team_role.isNotNull(), F.try_element_at(F.create_map(*pairs), team_role)), F.lit(""))


def _dim(df: DataFrame, key: str, value: str) -> DataFrame:
    """A code list (person types, team roles, countries; fixed, small lists) as a join side."""
    return df.select(F.col("id").alias(key), F.col("name__v").alias(value))


NULL_KEY_SPREAD = 1024


def left_lookup(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``df`` left-joined to ``dim`` on ``key``, with rows lacking a key spread out.

    Rows with a null key cannot match, but hashed on the key alone they would
    all land in one shuffle partition. They get a made-up key instead, one of
    many, that no real key equals.
    """
    spread = F.concat(F.lit("none-"), F.pmod(F.xxhash64(*df.columns), F.lit(NULL_KEY_SPREAD)))
    left = df.withColumn("_key", F.coalesce(F.col(key).cast("string"), spread))
    right = dim.withColumn("_key", F.col(key).cast("string")).drop(key)
    return left.join(right, "_key", "left").select(*df.columns, *[c for c in dim.columns if c != key])


def with_type_and_role(persons: DataFrame, person_type: DataFrame, team_role: DataFrame) -> DataFrame:
    """Distinct assignment rows with person type and team role names: all that eligibility needs."""
    return (distinct_rows(persons)
            .join(_dim(person_type, "person_type_id", "person_type"), "person_type_id", "left")
            .join(_dim(team_role, "team_role_id", "team_role"), "team_role_id", "left"))


def assignment_lookups(persons: DataFrame, person_type: DataFrame, team_role: DataFrame, study_country: DataFrame,
                       study_site: DataFrame, latest_studies: DataFrame) -> DataFrame:
    """Distinct assignment rows with their links resolved to names (null when unmatched).

    ``site_id`` and ``landed_at`` are kept last for further work; published results drop them.
    """
    sites = study_site.select(F.col("id").alias("site_id"), F.col("name__v").alias("site_name"))
    study = latest_studies.select(F.col("id").alias("study_id"), F.col("name__v").alias("study_name"),
                                  F.col("status__v").alias("study_status"))
    return (with_type_and_role(persons, person_type, team_role)
            .join(_dim(study_country, "study_country_id", "country"), "study_country_id", "left")
            .transform(lambda d: left_lookup(d, sites, "site_id"))
            .join(study, "study_id", "left")
            .select(*LOOKUP_COLUMNS, "site_id", "landed_at"))


def eligible_condition(role_map: Mapping[str, str] = rules.ROLE_MAP) -> Column:
    """External people, previously active, in a role that maps to a target role; never null."""
    return F.coalesce((F.col("person_type") != rules.EXCLUDED_PERSON_TYPE)
                      & (F.col("previous_study_state__c") == rules.ELIGIBLE_PREVIOUS_STATE)
                      & F.col("team_role").isin(*role_map.keys()), F.lit(False))


def eligible_assignments(lookups: DataFrame, role_map: Mapping[str, str] = rules.ROLE_MAP) -> DataFrame:
    """The assignments that meet ``eligible_condition``, with their target role."""
    return lookups.where(eligible_condition(role_map)).withColumn("study_role", study_role(F.col("team_role"), role_map))


def map_roles(persons: DataFrame, team_role: DataFrame, role_map: Mapping[str, str] = rules.ROLE_MAP) -> DataFrame:
    """Assignments per source team role, with the target role it maps to."""
    return (distinct_rows(persons).select("team_role_id")
            .join(_dim(team_role, "team_role_id", "team_role"), "team_role_id", "left")
            .groupBy("team_role").agg(F.count("*").alias("assignments"))
            .select("team_role", study_role(F.col("team_role"), role_map).alias("study_role"), "assignments"))


def study_staff_counts(eligible: DataFrame) -> DataFrame:
    """Per study and target role: eligible assignments, people and sites."""
    return (eligible.groupBy("study_id", "study_role")
            .agg(F.count("*").alias("assignments"),
                 F.count_distinct(email_key("email__clin")).alias("people"),
                 F.count_distinct("site_id").alias("sites")))


def studies_without_investigator(eligible_studies: DataFrame, eligible: DataFrame) -> DataFrame:
    """Eligible studies with no eligible principal investigator, with their coordinators."""
    per_study = (eligible.groupBy("study_id")
                 .agg(F.count_if(F.col("study_role") == rules.PRINCIPAL_INVESTIGATOR_ROLE).alias("pi"),
                      F.count_if(F.col("study_role") == rules.COORDINATOR_ROLE).alias("coordinators"))
                 .withColumnRenamed("study_id", "id"))
    return (eligible_studies.select("id", "name__v").join(per_study, "id", "left")
            .where(F.coalesce("pi", F.lit(0)) == 0)
            .select("id", "name__v", F.coalesce("coordinators", F.lit(0)).cast("bigint").alias("coordinators")))


def users_to_provision(eligible: DataFrame, user_keys: DataFrame) -> DataFrame:
    """People with eligible assignments and no account in the target directory."""
    keyed = eligible.select(strip_ws("email__clin").alias("user_key"), "study_id").where("user_key != ''")
    per_key = keyed.groupBy("user_key").agg(F.count("*").alias("assignments"),
                                            F.count_distinct("study_id").alias("studies"))
    cdms = user_keys.where(F.col("system") == "CDMS").select("user_key")
    ctms = user_keys.where(F.col("system") == "CTMS").select("user_key").withColumn("in_ctms", F.lit(True))
    return (per_key.join(cdms, "user_key", "left_anti").join(ctms, "user_key", "left")
            .select("user_key", "assignments", "studies", F.coalesce("in_ctms", F.lit(False)).alias("in_ctms")))


def site_staffing(eligible: DataFrame, study_site: DataFrame) -> DataFrame:
    """Per site: eligible investigators, coordinators and distinct people."""
    per_site = (eligible.where(F.col("site_id").isNotNull())
                .groupBy("site_id")
                .agg(F.count_if(F.col("study_role") == rules.PRINCIPAL_INVESTIGATOR_ROLE).alias("investigators"),
                     F.count_if(F.col("study_role") == rules.COORDINATOR_ROLE).alias("coordinators"),
                     F.count_distinct(email_key("email__clin")).alias("people")))
    sites = study_site.select(F.col("id").alias("site_id"), "study_id")
    return per_site.join(sites, "site_id", "left").select("site_id", "study_id", "investigators", "coordinators",
                                                          "people")


def utc_month(ts: Column, session_tz: str) -> Column:
    """'YYYY-MM' of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz")), "yyyy-MM")


def with_landing_lag(persons: DataFrame, session_tz: str) -> DataFrame:
    """Distinct rows with a change time: month landed (UTC) and lag in whole seconds."""
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros("modified_date__v")) / F.lit(1_000_000)).cast("bigint")
    return (distinct_rows(persons).where(F.col("modified_date__v").isNotNull())
            .select(utc_month(F.col("landed_at"), session_tz).alias("month"), lag.alias("lag")))


def landing_lag_stats(persons: DataFrame, session_tz: str,
                      late_seconds: int = rules.LATE_LANDING_SECONDS) -> DataFrame:
    """Per landing month: rows, late rows, min, max and exact lower median of the lag.

    Everything is derived from one histogram of (month, lag) counts, so the
    assignment table is read and de-duplicated once; the median comes from
    cumulative counts over the histogram (see ``kth_smallest``).
    """
    shared_dir(persons.sparkSession)
    hist = (with_landing_lag(persons, session_tz).groupBy("month", "lag").agg(F.count("*").alias("n"))
            .checkpoint())
    stats = (hist.groupBy("month")
             .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("lag") > late_seconds, F.col("n")).otherwise(0))
                  .alias("late_rows"),
                  F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag")))
    ranks = stats.select("month", F.ceil(F.col("rows") / 2).cast("bigint").alias("k"))
    median = kth_smallest(hist, ["month"], "lag", "n", ranks, "median_lag")
    return stats.join(median, "month").select("month", "rows", "late_rows", "min_lag", "max_lag", "median_lag")


def approx_landing_lag_quantiles(persons: DataFrame, session_tz: str, accuracy: int = 10_000) -> DataFrame:
    """Per landing month: approximate 50th, 90th and 99th lag percentiles (bounded sketch)."""
    q = F.percentile_approx(F.col("lag").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (with_landing_lag(persons, session_tz).groupBy("month")
            .agg(F.count("*").alias("rows"), q.alias("q"))
            .select("month", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_staff_per_study(persons: DataFrame, log_size: int = 14) -> DataFrame:
    """Per study: exact row count and an estimate of distinct people from a sketch
    that counts small studies exactly and has a standard error of 0.8 % beyond."""
    return (persons.groupBy("study_id")
            .agg(F.count("*").alias("rows"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(email_key("email__clin"), log_size)), F.lit(0))
                 .cast("double").alias("people_estimate")))


def top_emails(persons: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` e-mail keys with the most assignments (a top-k report).

    Counting is a pre-reduced aggregation; the top-k runs as a distributed
    take-ordered, so neither step holds all keys in one task.
    """
    counts = (distinct_rows(persons).select(email_key("email__clin").alias("email_key"))
              .where(F.col("email_key").isNotNull())
              .groupBy("email_key").agg(F.count("*").cast("double").alias("count_estimate")))
    return counts.orderBy(F.desc("count_estimate"), "email_key").limit(k)


def duplicate_assignments(persons: DataFrame) -> DataFrame:
    """People assigned more than once to one study and site under different ids."""
    rows = distinct_rows(persons).withColumn("email_key", email_key("email__clin")).where("email_key IS NOT NULL")
    return (rows.groupBy("email_key", "study_id", "site_id")
            .agg(F.array_sort(F.collect_set("id")).alias("ids"), F.count("*").alias("rows"))
            .where(F.size("ids") >= 2))


def person_email_conflicts(persons: DataFrame) -> DataFrame:
    """E-mail keys used under more than one (first, last) name pair."""
    rows = distinct_rows(persons).withColumn("email_key", email_key("email__clin")).where("email_key IS NOT NULL")
    return (rows.groupBy("email_key")
            .agg(F.collect_set(F.struct("first_name__v", "last_name__v")).alias("_pairs"),
                 F.count_distinct("id").alias("assignments"))
            .where(F.size("_pairs") > 1)
            .select("email_key",
                    F.array_sort(F.transform("_pairs", lambda p: F.concat_ws(" ", p["first_name__v"],
                                                                             p["last_name__v"]))).alias("names"),
                    "assignments"))


def changed_since(persons: DataFrame, cursor: str) -> DataFrame:
    """Distinct rows changed strictly after ``cursor`` (ISO-8601 text)."""
    return distinct_rows(persons).where(F.col("modified_date__v") > F.to_timestamp(F.lit(cursor)))


def latest_assignment_versions(persons: DataFrame) -> DataFrame:
    """One row per id: largest change time (null lowest), then landing time, then
    the greatest row value; exact copies act as one, and landing order is irrelevant."""
    # An assignment has few versions: reducing them before the shuffle would sort, and spill, almost all rows for nothing.
    # Taking ``id`` from the grouping, not from the row, tells Spark that the result is still partitioned by it.
    newest = F.max(F.struct("modified_date__v", "landed_at", F.struct(*PERSON_COLUMNS).alias("row")))
    return persons.repartition("id").groupBy("id").agg(newest.alias("r")).select("id", *[F.col("r.row")[c].alias(c) for c in PERSON_COLUMNS if c != "id"])


def assignment_change_history(persons: DataFrame) -> DataFrame:
    """Per assignment id: how many distinct landed rows and change times it has,
    the span of its changes and landings, and the states it passed through."""
    return (distinct_rows(persons).groupBy("id")
            .agg(F.count("*").alias("rows"), F.count_distinct("modified_date__v").alias("versions"),
                 F.min("modified_date__v").alias("first_modified"), F.max("modified_date__v").alias("last_modified"),
                 F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
                 F.array_sort(F.collect_set("state__v")).alias("states")))
