"""Preparing the documents table for training: five stages, each working on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge.llm.bpe_codec import encode_documents, tokenizer_json
from trialbridge.llm.decontamination import find_contamination
from trialbridge.llm.language_id import UNKNOWN, identify_languages, learn_languages
from trialbridge.llm.line_dedup import WHITE, remove_common_lines
from trialbridge.llm.near_dedup import near_duplicate_groups
from trialbridge.llm.text import documents_of
from trialbridge.session import table, work_dir


def _only(docs: DataFrame, decided: DataFrame, keep: F.Column) -> DataFrame:
    """The rows of ``docs`` whose document passes ``keep``, a condition on ``decided``."""
    chosen = decided.where(keep).select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, docs["doc_id"] == chosen["_chosen"], "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: those without letters.

    If no row has a language to learn from, every document with a letter stays.
    """
    filters = learn_languages(docs)
    if not filters.languages:
        return _only(docs, documents_of(docs), F.col("text").rlike(r"\p{L}"))
    return _only(docs, identify_languages(docs, filters), F.col("lang_pred") != UNKNOWN)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that at least five documents share; documents of which nothing is left go."""
    text = F.col("kept.text")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    rows = docs.alias("docs").join(remove_common_lines(docs).alias("kept"), F.col("docs.doc_id") == F.col("kept.doc_id"))
    return rows.where(F.btrim(text, F.lit(WHITE)) != "").select(
        *[changed.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id."""
    return _only(docs, near_duplicate_groups(docs, shingle=5), F.col("doc_id") == F.col("component_id"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat ten or more words of a benchmark item."""
    return _only(docs, find_contamination(docs, table(spark, sf_dir, "benchmark"), changes=0), F.col("n_hit") == 0)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the token ids of each text."""
    return encode_documents(docs, tokenizer_json())


STAGES = [
    ("language", known_language),
    ("common lines", without_common_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmark_passages),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
