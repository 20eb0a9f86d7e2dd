"""Landed result pages of the source's incremental study query.

A landed page holds one HTTP response: its status, the ``next_page`` link,
an ``errors`` list and the ``data`` array of study records. An extract is one
run of the query, spread over pages 1..n.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORG_NAMES_TYPE = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([T.StructField("organization__vr.name__v", T.StringType())]))),
])

STUDY_RECORD = T.StructType([
    T.StructField("name__v", T.StringType()),
    T.StructField("protocol_title__clin", T.StringType()),
    T.StructField("global_id__sys", T.StringType()),
    T.StructField("state__v", T.StringType()),
    T.StructField("connect_to_vault_cdms__v", T.BooleanType()),
    T.StructField("study_type__v", T.StringType()),
    T.StructField("milestone_master_set__v", T.StringType()),
    T.StructField("plat_edl_template__v", T.StringType()),
    T.StructField("critical_path_study__c", T.StringType()),
    T.StructField("cancellation_date__c", T.StringType()),
    T.StructField("european_union_study__c", T.StringType()),
    T.StructField("status__v", T.StringType()),
    T.StructField("study_migration__v", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("sponsoringfunding__c", T.StringType()),
    T.StructField("sponsor_organization__v", T.StringType()),
    T.StructField("external_id__v", T.StringType()),
    T.StructField("organization_names", ORG_NAMES_TYPE),
    T.StructField("modified_date__v", T.TimestampType()),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("next_page", T.StringType()),
    T.StructField("errors", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()), T.StructField("message", T.StringType())]))),
    T.StructField("data", T.ArrayType(STUDY_RECORD)),
    T.StructField("fetched_at", T.TimestampType()),
])

# Record columns in output order: locators first, then the record's fields.
RECORD_COLUMNS = ["id", "name__v", "protocol_title__clin", "global_id__sys", "state__v",
                  "connect_to_vault_cdms__v", "study_type__v", "milestone_master_set__v",
                  "plat_edl_template__v", "critical_path_study__c", "cancellation_date__c",
                  "european_union_study__c", "status__v", "study_migration__v", "sponsoringfunding__c",
                  "sponsor_organization__v", "external_id__v", "organization_names", "modified_date__v"]
LOCATOR = ["extract_id", "page_no", "record_no"]


def page_schema(fields: Iterable[str] | None = None) -> T.StructType:
    """The schema of landed pages, with only the named record fields (default: all)."""
    if fields is None:
        return PAGE_SCHEMA
    record = T.StructType([f for f in STUDY_RECORD if f.name in {*fields}])
    return T.StructType([T.StructField("data", T.ArrayType(record)) if f.name == "data" else f for f in PAGE_SCHEMA])


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet", fields: Iterable[str] | None = None) -> DataFrame:
    """Landed pages read with the declared schema (never inferred).

    A job that needs few record fields names them in ``fields``; no others are read.

    ``fmt`` is "parquet" for landed tables or "json" for pages landed as JSON
    lines (one response per line, with the landing fields extract_id, page_no,
    http_status and fetched_at beside the response's data, errors and
    next_page); fields absent from a page read as null.
    """
    reader = spark.read.schema(page_schema(fields))
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)


def landed_records(pages: DataFrame) -> DataFrame:
    """One row per entry of ``data``; record_no is its 0-based position.

    Records of a page that landed twice appear twice. Filter them first, then
    drop the copies with ``once``: that moves far fewer rows.
    """
    read = {f.name for f in pages.schema["data"].dataType.elementType}
    return (pages.select("extract_id", "page_no", "fetched_at",
                         F.posexplode("data").alias("record_no", "r"))
            .select(*LOCATOR, *[F.col("r")[c].alias(c) for c in RECORD_COLUMNS if c in read], "fetched_at"))


def once(records: DataFrame) -> DataFrame:
    """One copy of each record; re-landed copies are identical."""
    return records.dropDuplicates(LOCATOR)


def scan_study_pages(pages: DataFrame) -> DataFrame:
    """Every study record of every landed page, whatever the page status."""
    return once(landed_records(pages))


def page_summary(pages: DataFrame) -> DataFrame:
    """Per (extract_id, page_no): judged over all copies of the page."""
    bad = (F.col("http_status") != 200) | (F.coalesce(F.size("errors"), F.lit(0)) > 0)
    # Counting ids reads one leaf of the record struct instead of all of it.
    n = F.coalesce(F.size(F.col("data.id")), F.lit(0))
    return (pages.select("extract_id", "page_no", bad.alias("bad"), F.col("next_page").isNull().alias("next_null"),
                         n.alias("n"), "http_status")
            .groupBy("extract_id", "page_no")
            .agg(F.bool_or("bad").alias("bad"),
                 F.bool_and("next_null").alias("all_next_null"),
                 F.bool_and(~F.col("next_null")).alias("all_next_set"),
                 F.max("n").alias("records"),
                 F.bool_or(F.col("bad") & (F.col("http_status") == 401)).alias("bad_401")))


def summarize_extracts(page_summary: DataFrame) -> DataFrame:
    """Extract completeness from per-page summaries (see ``extract_completeness``)."""
    last = F.max_by(F.col("all_next_null"), F.col("page_no"))
    agg = (page_summary.groupBy("extract_id")
           .agg(F.count("*").cast("int").alias("page_count"),
                F.sum("records").cast("bigint").alias("record_count"),
                F.min(F.when(F.col("bad"), F.col("page_no"))).alias("first_bad_page"),
                F.min_by(F.col("bad_401"), F.when(F.col("bad"), F.col("page_no"))).alias("first_bad_401"),
                F.min("page_no").alias("min_page"), F.max("page_no").alias("max_page"),
                last.alias("last_next_null"),
                F.sum(F.col("all_next_set").cast("int")).alias("pages_with_next")))
    complete = (F.col("first_bad_page").isNull() & (F.col("min_page") == 1)
                & (F.col("max_page") == F.col("page_count")) & F.col("last_next_null")
                & (F.col("pages_with_next") == F.col("page_count") - 1))
    return agg.select("extract_id", "page_count", "record_count", "first_bad_page",
                      F.coalesce(complete, F.lit(False)).alias("complete"),
                      F.coalesce(F.col("first_bad_401"), F.lit(False)).alias("expired"))


def extract_completeness(pages: DataFrame) -> DataFrame:
    """Strict page policy, one row per extract.

    A page is bad when its status is not 200 or it carries errors. An extract is
    complete when no page is bad, its pages run 1..max without gaps, the last
    page has no next link and every other page has one.
    """
    return summarize_extracts(page_summary(pages)).drop("expired")


def complete_extract_ids(pages: DataFrame) -> DataFrame:
    """Ids of the extracts that pass the strict page policy."""
    return extract_completeness(pages).where("complete").select("extract_id")


def complete_records(pages: DataFrame) -> DataFrame:
    """Landed records of complete extracts only (the strict policy), with copies (see ``landed_records``)."""
    return landed_records(pages).join(complete_extract_ids(pages), "extract_id", "left_semi")


def scan_tolerant_extract(pages: DataFrame) -> DataFrame:
    """Tolerant page policy: records of the pages before an extract's first bad
    page (all pages when none is bad); nothing at all when that bad page is a
    401 session expiry. ``complete`` tells whether the extract had no bad page; pages may still be missing.
    """
    summary = summarize_extracts(page_summary(pages)).where(~F.col("expired"))
    return once(landed_records(pages)
                .join(summary.select("extract_id", "first_bad_page"), "extract_id")
                .where(F.col("first_bad_page").isNull() | (F.col("page_no") < F.col("first_bad_page")))
                .select(*LOCATOR, "id", "name__v", "modified_date__v", F.col("first_bad_page").isNull().alias("complete")))
