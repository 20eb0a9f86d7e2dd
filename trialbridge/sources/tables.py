"""Landed tables of one folder, read with the schemas the jobs rely on."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.sources.pages import landed_records, once, read_pages


def path_of(base: str, name: str) -> str:
    """The path of table ``name`` in the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``base``."""
    return spark.read.parquet(path_of(base, name))


def pages(spark: SparkSession, base: str, fields: Iterable[str] | None = None) -> DataFrame:
    """The landed result pages of the folder, with the named record fields (default: all)."""
    return read_pages(spark, path_of(base, "study_page"), fields=fields)


def records(spark: SparkSession, base: str, fields: Iterable[str] | None = None, copies: bool = False) -> DataFrame:
    """Every landed study record; with ``copies``, those of a page that landed twice
    appear twice, which saves a shuffle where repeats do not matter."""
    rows = landed_records(pages(spark, base, fields))
    return rows if copies else once(rows)


def template(spark: SparkSession, base: str) -> DataFrame:
    """The landed user-import template rows of the folder."""
    return read(spark, base, "import_template")


def template_as_strings(template_df: DataFrame) -> DataFrame:
    """The 29 template columns as text with missing cells as ''; nothing else changes."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c in template_df.columns
            else F.lit("").alias(c) for c in rules.TEMPLATE_COLUMNS]
    return template_df.select("source_file", "row_idx", *cols)
