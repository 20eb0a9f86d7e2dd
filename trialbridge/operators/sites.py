"""Study-site relations: the target's nested site lists and the source's sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.nested import decode_name_list
from trialbridge.functions.text import clean, strip_ws


def decode_site_cells(cdms_study: DataFrame) -> DataFrame:
    """Each target snapshot row's site-list cell decoded into names.

    Python-literal and JSON cells decode alike. A cell is readable when it is an
    object whose 'data' is a list of objects; anything else (null, '[]', a cut-off
    cell) is flagged unreadable and gives no names.
    """
    parsed = decode_name_list(F.col("sites__vr"))
    data = parsed.getField("data")
    return cdms_study.select(
        "snapshot_id", "row_idx", "name__v",
        data.isNotNull().alias("readable"),
        F.coalesce(F.transform(data, lambda x: x.getField("name__v")), F.array().cast("array<string>"))
        .alias("site_names"))


def study_site_sets(cdms_study: DataFrame) -> DataFrame:
    """Target study name -> set of its site names.

    The study key is the stripped name; for a repeated key the last snapshot row
    wins (largest snapshot_id, then row_idx), even when its cell is unreadable:
    the study then exists with no sites.
    """
    last = (cdms_study.select(clean("name__v").alias("study"), "snapshot_id", "row_idx", "sites__vr")
            .groupBy("study")
            .agg(F.max_by("sites__vr", F.struct("snapshot_id", "row_idx")).alias("sites__vr")))
    data = decode_name_list(F.col("sites__vr")).getField("data")
    names = F.filter(F.transform(data, lambda x: strip_ws(x.getField("name__v"))),
                     lambda n: n.isNotNull() & (n != F.lit("")))
    return last.select(
        "study",
        data.isNotNull().alias("readable"),
        F.coalesce(F.array_sort(F.array_distinct(names)), F.array().cast("array<string>")).alias("sites"))


def active_sites_nested(latest: DataFrame, study_site: DataFrame) -> DataFrame:
    """Each active study with its active sites nested, sorted by site id.

    Sites are filtered before nesting so that a study without active sites still
    appears, with an empty list.
    """
    active = latest.where(F.col("status__v") == rules.ACTIVE_STATUS).select(
        F.col("id").alias("study_id"), F.col("name__v").alias("study_name"))
    sites = (study_site.where(F.col("status__v") == rules.ACTIVE_STATUS)
             .join(active.select("study_id"), "study_id", "left_semi")
             .groupBy("study_id")
             .agg(F.sort_array(F.collect_list(F.struct(F.col("id").alias("site_id"), F.col("name__v").alias("name"))))
                  .alias("sites")))
    empty = F.array().cast("array<struct<site_id:bigint,name:string>>")
    return (active.join(sites, "study_id", "left")
            .select("study_id", "study_name", F.coalesce("sites", empty).alias("sites")))


def invert_site_studies(latest: DataFrame, study_site: DataFrame) -> DataFrame:
    """Study name -> sites built from site-first rows, merging every row of a name."""
    names = latest.select(F.col("id").alias("study_id"), clean("name__v").alias("study")).where("study != ''")
    sites = study_site.select("study_id", strip_ws("name__v").alias("site"))
    return (sites.join(names, "study_id")
            .groupBy("study")
            .agg(F.array_sort(F.collect_set(F.when(F.col("site") != "", F.col("site")))).alias("sites")))


def invert_site_first_rows(site_rows: DataFrame, site_col: str = "name__v",
                           studies_col: str = "study__vr") -> DataFrame:
    """Study -> sites from a site-first snapshot, whose rows name a site and hold
    its studies in a nested list cell ({'data': [{'name__v': study}, ...]}).

    Unreadable cells are skipped; repeated studies are merged (all their sites
    kept), not overwritten; names are stripped and blanks dropped.
    """
    studies = decode_name_list(F.col(studies_col)).getField("data")
    pairs = (site_rows.select(strip_ws(site_col).alias("site"),
                              F.explode(F.coalesce(studies, F.array().cast("array<struct<name__v:string>>")))
                              .alias("s"))
             .select(strip_ws(F.col("s.name__v")).alias("study"), "site")
             .where(F.col("study").isNotNull() & (F.col("study") != "")))
    return (pairs.groupBy("study")
            .agg(F.array_sort(F.collect_set(F.when(F.col("site") != "", F.col("site")))).alias("sites")))


def site_target_gap(latest: DataFrame, study_site: DataFrame, site_sets: DataFrame) -> DataFrame:
    """For studies known to both systems: active source sites the target lacks,
    and target sites the source does not list."""
    studies = (latest.select(F.col("id").alias("study_id"), clean("name__v").alias("study"))
               .where("study != ''")
               .join(site_sets.select("study", F.col("sites").alias("target_sites")), "study"))
    source = (study_site.where(F.col("status__v") == rules.ACTIVE_STATUS)
              .select("study_id", strip_ws("name__v").alias("site"))
              .where(F.col("site").isNotNull() & (F.col("site") != ""))
              .groupBy("study_id").agg(F.collect_set("site").alias("source_sites")))
    empty = F.array().cast("array<string>")
    joined = studies.join(source, "study_id", "left").withColumn(
        "source_sites", F.coalesce("source_sites", empty))
    return joined.select(
        "study_id", "study",
        F.array_sort(F.array_except("source_sites", "target_sites")).alias("missing_in_target"),
        F.array_sort(F.array_except("target_sites", "source_sites")).alias("extra_in_target"))


def study_target_gap(latest: DataFrame, eligible: DataFrame, site_sets: DataFrame) -> DataFrame:
    """Eligible studies the target lacks, and target studies no source study names."""
    keys = site_sets.select(F.col("study").alias("name")).where("name != ''")
    not_in_target = (eligible.select(clean("name__v").alias("name"), "id").where("name != ''")
                     .join(keys, "name", "left_anti")
                     .select(F.lit("NOT_IN_TARGET").alias("gap"), "name", "id"))
    source_names = latest.select(clean("name__v").alias("name"))
    only_in_target = (keys.join(source_names, "name", "left_anti")
                      .select(F.lit("ONLY_IN_TARGET").alias("gap"), "name", F.lit(None).cast("bigint").alias("id")))
    return not_in_target.unionByName(only_in_target).distinct()
