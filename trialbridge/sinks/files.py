"""File sinks: CSV outputs per run, the append-only failure ledger and cursor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialbridge.session import exists

# Writes text exactly: no trimming, '' for empty strings and for null, quotes
# doubled inside quoted cells, cells quoted only when they need it.
CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "quote": '"', "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header. Nested columns must be turned into text first."""
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files written by ``write_csv``, every value as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


PAGES_PER_FILE = 1000


def write_extracts(rows: DataFrame, path: str) -> None:
    """Write the rows of each extract as Parquet into its own ``extract_id=`` folder, replacing only these folders.

    An extract's rows meet in one task first, or a long extract's in one per ``PAGES_PER_FILE`` pages. Otherwise
    every task would write a file for every extract, and opening these small files would take most of the time.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(tasks, "extract_id", F.floor(F.col("page_no") / PAGES_PER_FILE))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_id").parquet(path))


LEDGER_SCHEMA = T.StructType([
    T.StructField("study_master_name", T.StringType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def append_ledger(rows: DataFrame, ledger_path: str) -> None:
    """Append failures (study_master_name, external_id, reason) to the ledger.

    The ledger is append-only by design: a rerun that fails again appends again.
    """
    rows.select(*[F.col(f.name).cast("string") for f in LEDGER_SCHEMA.fields]).write.mode("append").parquet(ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The failure ledger (empty when nothing was appended yet)."""
    if not exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


CURSOR_SCHEMA = T.StructType([
    T.StructField("flow", T.StringType()),
    T.StructField("extract_id", T.LongType()),
    T.StructField("cursor", T.TimestampType()),
])


def append_cursor(spark: SparkSession, cursor_path: str, flow: str, run_key: int | None, cursor) -> None:
    """Append one (flow, run, cursor) entry; call only after the run's output is written."""
    spark.createDataFrame([(flow, run_key, cursor)], CURSOR_SCHEMA).write.mode("append").parquet(cursor_path)


def current_cursor(spark: SparkSession, cursor_path: str, flow: str, default):
    """The largest cursor stored for ``flow``, or ``default`` when it has none."""
    if not exists(spark, cursor_path):
        return default
    row = (spark.read.schema(CURSOR_SCHEMA).parquet(cursor_path).where(F.col("flow") == flow)
           .agg(F.max("cursor").alias("c")).first())
    return row["c"] if row and row["c"] is not None else default
