"""The corpus operators over a folder of landed tables, with digests instead of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge.llm.bpe_codec import decode_documents, encode_documents, tokenizer_json
from trialbridge.llm.decontamination import find_contamination
from trialbridge.llm.language_id import identify_languages, learn_languages
from trialbridge.llm.lexical_search import search
from trialbridge.llm.line_dedup import remove_common_lines
from trialbridge.llm.near_dedup import near_duplicate_groups
from trialbridge.llm.phrase_fingerprint import compare_with_edits
from trialbridge.llm.quality_model import learn_quality, score_quality
from trialbridge.llm.secret_scan import count_of, find_secrets, spans_text
from trialbridge.llm.substring_dedup import remove_repeated_passages
from trialbridge.llm.token_counts import count_tokens
from trialbridge.session import table


def passages_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words repeat an earlier passage of 20 words, and a digest of the rest."""
    out = remove_repeated_passages(table(spark, tables_dir, "documents"), window=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def lines_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its lines at least five documents share, and a digest of the others."""
    out = remove_common_lines(table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of BPE tokens, and digests of the tokens and of the text decoded from them."""
    spec = tokenizer_json()
    out = decode_documents(encode_documents(table(spark, tables_dir, "documents"), spec), spec)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("text", 256).alias("decoded_sha256"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of secrets of fixed shape, a digest of their places, and all spans."""
    base = F.filter("spans", lambda s: s["kind"] != "password")
    return find_secrets(table(spark, tables_dir, "documents")).select(
        "doc_id", count_of("assign").alias("n_assign"), count_of("access").alias("n_access"),
        count_of("hex").alias("n_hex"), F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))


def fold(folds: int) -> F.Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model that never sees the labels of the held-out third."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = learn_quality(docs, labels.where(fold(3) != 1).select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages_identified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not held out."""
    docs = table(spark, tables_dir, "documents")
    filters = learn_languages(docs.where(fold(5) != 0))
    return identify_languages(docs, filters).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def phrase_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike neighbours are."""
    return compare_with_edits(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def contamination_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words inside benchmark passages of ten words, and a digest of the items they belong to."""
    out = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), window=10)
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                      (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group of near copies (80 % of four-word shingles in common) and whether it stays."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), shingle=4, percent=80).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def tokens_counted(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Per document: its length in bytes and BPE tokens, and whether it exceeds ``limit`` tokens."""
    return count_tokens(table(spark, tables_dir, "documents"), tokenizer_json()).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def documents_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)
