"""Study creation: request screening, response classification and reconciliation.

A creation run is a list of input rows (name, external id, global id). Each
sendable row becomes one create request; the responses are logged; a later
snapshot of the target tells which studies now exist. Processing of a run
stops at the first session expiry: that row and all later rows are HALTED.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.responses import http_error, response_result, session_expired
from trialbridge.functions.text import clean
from trialbridge.sinks.payloads import study_create_body

REQUIRED_COLUMNS = ("name__v", "external_id__v", "global_id__sys")


def check_required_columns(df: DataFrame) -> None:
    """Stop before any request when a required column is absent."""
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"creation input lacks required column(s): {', '.join(missing)}")


def cleaned_inputs(run_log: DataFrame) -> DataFrame:
    """Request values stripped, with null as ''."""
    check_required_columns(run_log)
    return run_log.withColumns({"name": clean("name__v"), "external_id": clean("external_id__v"),
                                "global_id": clean("global_id__sys")})


def missing_required() -> Column:
    """True when the cleaned name or global id is blank."""
    return (F.col("name") == "") | (F.col("global_id") == "")


def study_create_requests(run_log: DataFrame, organization: str = rules.DEFAULT_ORGANIZATION) -> DataFrame:
    """One row per input row: READY with a JSON body, or MISSING_REQUIRED with its reason."""
    rows = cleaned_inputs(run_log)
    missing = missing_required()
    return rows.select(
        "run_id", "row_idx", F.col("name").alias("study_master_name"), "external_id",
        F.when(missing, F.lit(rules.MISSING_REQUIRED)).otherwise(F.lit(rules.READY)).alias("status"),
        F.when(~missing, study_create_body(F.col("name"), F.col("external_id"), organization)).alias("body"),
        F.when(missing, F.lit(rules.REASONS[rules.MISSING_REQUIRED])).alias("reason"))


def classify_responses(run_log: DataFrame) -> DataFrame:
    """Each logged response as SUCCESS, SESSION_EXPIRED, a transport error or HTTP <status>."""
    sent = run_log.where(F.col("http_status").isNotNull() | F.col("transport_error").isNotNull())
    result = response_result(F.col("http_status"), F.col("response_body"), F.col("transport_error"))
    return sent.select("run_id", "row_idx", result.alias("result"),
                       (result == rules.SUCCESS).alias("submitted"))


def halt_rows(rows: DataFrame) -> DataFrame:
    """Per run, the smallest row_idx of a sendable row whose response reports an
    expired session (null when none). One small row per run."""
    expired = ~missing_required() & session_expired(F.col("response_body"))
    return rows.groupBy("run_id").agg(F.min(F.when(expired, F.col("row_idx"))).alias("halt_row_idx"))


def target_names(cdms_study: DataFrame) -> DataFrame:
    """Stripped names of every target snapshot row (status and sites do not matter)."""
    return cdms_study.select(clean("name__v").alias("name")).distinct()


def reconcile(run_log: DataFrame, cdms_study: DataFrame) -> DataFrame:
    """Final outcome of every input row, with its error and failure-ledger reason."""
    rows = cleaned_inputs(run_log)
    found = target_names(cdms_study).withColumn("_found", F.lit(True))
    joined = (rows.join(halt_rows(rows), "run_id", "left")
              .join(found, "name", "left"))
    halted = F.col("halt_row_idx").isNotNull() & (F.col("row_idx") >= F.col("halt_row_idx"))
    ok = (F.col("http_status") == 200) & F.col("transport_error").isNull()
    outcome = (F.when(halted, F.lit(rules.HALTED))
               .when(missing_required(), F.lit(rules.MISSING_REQUIRED))
               .when(F.col("_found").isNotNull() & (F.col("name") != ""), F.lit(rules.VERIFIED))
               .when(ok, F.lit(rules.CREATED_NOT_FOUND))
               .otherwise(F.lit(rules.CREATE_FAILED)))
    o = F.col("outcome")
    error = (F.when(o.isin(rules.HALTED, rules.MISSING_REQUIRED) | (F.col("http_status") == 200), F.lit(None))
             .when(F.col("transport_error").isNotNull(), F.col("transport_error"))
             .otherwise(http_error(F.col("http_status"))))
    reason = F.lit(None).cast("string")
    for code, text in rules.REASONS.items():
        reason = F.when(o == code, F.lit(text)).otherwise(reason)
    return (joined.withColumn("outcome", outcome)
            .select("run_id", "row_idx", F.col("name").alias("study_master_name"), "external_id", "outcome",
                    error.cast("string").alias("error"), reason.alias("reason"), "sent_at"))


def ledger_rows(outcomes: DataFrame) -> DataFrame:
    """Failure-ledger entries: every outcome with a reason (HALTED rows have none)."""
    return outcomes.where(F.col("reason").isNotNull()).select("study_master_name", "external_id", "reason")


def halt_on_expiry(run_log: DataFrame) -> DataFrame:
    """Per run: the halt row, its row count and how many rows the halt cut off."""
    rows = cleaned_inputs(run_log)
    halts = halt_rows(rows)
    counts = (rows.join(halts, "run_id", "left")
              .groupBy("run_id")
              .agg(F.first("halt_row_idx").alias("halt_row_idx"), F.count("*").alias("rows_total"),
                   F.count_if(F.col("halt_row_idx").isNotNull() & (F.col("row_idx") >= F.col("halt_row_idx")))
                   .alias("rows_halted")))
    return counts


def ledger_summary(outcomes: DataFrame) -> DataFrame:
    """Per run and outcome: rows and the span of their send times."""
    return (outcomes.groupBy("run_id", "outcome")
            .agg(F.count("*").alias("rows"), F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at")))


def required_value_split(run_log: DataFrame) -> DataFrame:
    """Per run: rows with and without the required values."""
    rows = cleaned_inputs(run_log)
    no_name, no_gid = F.col("name") == "", F.col("global_id") == ""
    return (rows.groupBy("run_id")
            .agg(F.count("*").alias("rows"), F.count_if(no_name).alias("missing_name"),
                 F.count_if(no_gid).alias("missing_global_id"), F.count_if(no_name | no_gid).alias("missing_required"),
                 F.count_if(~no_name & ~no_gid & (F.col("external_id") == "")).alias("blank_external_id")))


def verify_created(run_log: DataFrame, cdms_study: DataFrame) -> DataFrame:
    """Per submitted study name: whether the target snapshot now holds it."""
    names = (run_log.select(clean("name__v").alias("name")).where("name != ''")
             .groupBy("name").agg(F.count("*").alias("submissions")))
    found = target_names(cdms_study).withColumn("found", F.lit(True))
    return (names.join(found, "name", "left")
            .select("name", F.coalesce("found", F.lit(False)).alias("found"), "submissions"))
