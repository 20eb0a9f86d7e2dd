"""Removing boilerplate lines that recur in many documents.

Only hashes of line keys are shuffled: range-partitioned and sorted by hash,
document and position, so that a very common line spreads over several ranges.
Each range sums up its keys, and a key's ranges learn from the sums of all of
them whether it is common, so no task ever gets all places of one line.
What comes back per document is a compressed keep bitmap, never text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge.llm.text import documents_of, saved

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: F.Column) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key hash, document, positions, range) of every line key of at least ``min_chars`` characters, in hash order."""
    lines = docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    long = (lines.where(F.length("line") >= min_chars).select("doc_id", "pos", F.btrim("line", F.lit(WHITE)).alias("key"))
            .where(F.length("key") >= min_chars))
    ascii_only = F.octet_length("key") == F.length("key")
    key = F.when(ascii_only, F.lower("key")).otherwise(F.translate("key", UPPER, LOWER))
    # Written first: range partitioning reads its input twice.
    hashed = saved(long.select("doc_id", "pos", key.alias("key")).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "pos"))
    return (hashed.repartitionByRange("h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "pos")
            .groupBy("h1", "h2", "doc_id").agg(F.collect_list("pos").alias("positions"))
            .withColumn("range", F.spark_partition_id()))


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """For documents that lose lines: ``keep``, a map from block number to the 64 keep bits of that block of
    lines (a block without an entry is kept whole), and ``n_dropped``."""
    keys = saved(line_keys(docs, min_chars))
    in_range = keys.groupBy("h1", "h2", "range").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
    common = (in_range.groupBy("h1", "h2").agg(F.sum("n").alias("n_docs"), F.max("last").alias("keeper"),
                                               F.collect_list("range").alias("ranges"))
              .where(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper", F.explode("ranges").alias("range")))
    dropped = (keys.join(common, ["h1", "h2", "range"]).where(F.col("doc_id") != F.col("keeper"))
               .select("doc_id", F.explode("positions").alias("pos")))
    blocks = (dropped.groupBy("doc_id", F.shiftright("pos", 6).alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, pos & 63)")).alias("bits")))
    return blocks.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("bits")))).alias("keep"),
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"))


def remove_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents share.

    Lines are compared by key: white space stripped at both ends, A-Z as a-z.
    Keys shorter than ``min_chars`` characters always stay. The document of
    the largest ``doc_id`` keeps its copies. Returns ``doc_id``, ``n_lines``
    (before), ``n_dropped`` and ``text`` (the other lines). A null or empty text
    is one empty line.
    """
    rows = documents_of(docs)
    bitmaps = keep_bitmaps(rows, min_chars, min_docs)
    text = F.coalesce("text", F.lit(""))
    kept = F.filter(_lines(F.col("text")), lambda line, i: F.coalesce(
        F.getbit(F.col("keep")[F.shiftright(i, 6)], i.bitwiseAND(63)), F.lit(1)) == 1)
    return rows.join(bitmaps, "doc_id", "left").select(
        "doc_id", (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text"))
