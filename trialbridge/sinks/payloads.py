"""Request bodies: bulk user import (JSON), CSV upload chunks and study creation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.text import csv_field
from trialbridge.operators.ordering import dense_position
from trialbridge.session import shared_dir

DEFAULT_BATCH = 500
DEFAULT_CHUNK = 1000


def release_gate(template: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All or nothing per file: a file with any rejected row is withheld whole.

    Two passes by construction: every verdict of a file is counted before any of
    its rows passes the semi-join. Returns (released template rows, withheld files
    with their rejected-row counts and the number of rows per failed check).
    """
    shared_dir(verdicts.sparkSession)
    # One small row per file, materialised once: both outputs and the later
    # payload jobs read it instead of validating every row again.
    failed = F.when(F.col("error_code").isNotNull(), F.struct("error_code", "n"))
    per_file = (verdicts.groupBy("source_file", "error_code").agg(F.count("*").alias("n"))
                .groupBy("source_file")
                .agg(F.coalesce(F.sum(failed["n"]), F.lit(0)).alias("rejected_rows"), F.sum("n").alias("rows"),
                     F.array_join(F.transform(F.array_sort(F.collect_list(failed)),
                                              lambda e: F.concat_ws(": ", e["error_code"], e["n"])), ", ").alias("reason"))
                .checkpoint())
    released_files = per_file.where(F.col("rejected_rows") == 0).select("source_file")
    withheld = per_file.where(F.col("rejected_rows") > 0)
    return template.join(released_files, "source_file", "left_semi"), withheld


def _batched(rows: DataFrame, size: int) -> DataFrame:
    """Rows numbered within their file by row_idx and cut into batches of ``size``."""
    return (dense_position(rows, ["source_file"], "row_idx", "_pos")
            .withColumn("batch_no", F.floor(F.col("_pos") / F.lit(size)).cast("int")))


def _user_object(blank_nulls: bool = True) -> Column:
    fields = []
    for header, col in zip(rules.TEMPLATE_HEADERS, rules.TEMPLATE_COLUMNS):
        v = F.col(col).cast("string")
        fields.append((F.coalesce(v, F.lit("")) if blank_nulls else v).alias(header))
    return F.struct(*fields)


def user_import_batches(rows: DataFrame, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """One bulk request body per batch: {"append_site_country_access": true, "users": [...]}.

    Users keep file order and their untrimmed values; null is sent as ''. A batch
    holds at most ``batch_size`` rows, so no body grows with the file.
    """
    batched = _batched(rows, batch_size).select("source_file", "batch_no", "row_idx",
                                                _user_object().alias("user"))
    grouped = (batched.groupBy("source_file", "batch_no")
               .agg(F.sort_array(F.collect_list(F.struct("row_idx", "user"))).alias("_rows")))
    body = F.to_json(F.struct(F.lit(True).alias("append_site_country_access"),
                              F.transform("_rows", lambda r: r["user"]).alias("users")))
    return grouped.select(
        "source_file", "batch_no", F.size("_rows").alias("row_count"),
        F.col("_rows")[0]["row_idx"].alias("first_row_idx"),
        F.element_at("_rows", -1)["row_idx"].alias("last_row_idx"),
        body.alias("payload"))


CSV_HEADER_LINE = ",".join(rules.TEMPLATE_HEADERS)


def csv_line(columns=rules.TEMPLATE_COLUMNS) -> Column:
    """One template row as a CSV line (no line break)."""
    return F.concat_ws(",", *[csv_field(c) for c in columns])


def csv_chunks(rows: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """CSV upload bodies of at most ``chunk_size`` rows each, header first, labelled text/csv."""
    batched = _batched(rows, chunk_size).select("source_file", F.col("batch_no").alias("chunk_no"), "row_idx",
                                                csv_line().alias("line"))
    grouped = (batched.groupBy("source_file", "chunk_no")
               .agg(F.sort_array(F.collect_list(F.struct("row_idx", "line"))).alias("_lines")))
    body = F.concat(F.lit(CSV_HEADER_LINE + "\n"), F.array_join(F.transform("_lines", lambda r: r["line"]), "\n"))
    return grouped.select("source_file", "chunk_no", F.size("_lines").alias("row_count"),
                          F.lit("text/csv").alias("content_type"), body.alias("body"))


def study_create_body(name: Column, external_id: Column, organization: str = rules.DEFAULT_ORGANIZATION) -> Column:
    """{"study_master_name": ..., "organization_name": ..., "external_id": ...}"""
    return F.to_json(F.struct(name.alias("study_master_name"), F.lit(organization).alias("organization_name"),
                              external_id.alias("external_id")))
