"""Order-dependent helpers that scale: positions, running maxima and exact k-th values.

A single window over all rows of a group puts the whole group in one task.
These helpers split the order key into blocks, aggregate per block (a small
table), take prefix sums or maxima over the blocks, and finish with windows
bounded by the block size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialbridge.session import shared_dir

DEFAULT_BLOCK = 1 << 16


def dense_position(df: DataFrame, group_cols: Sequence[str], order_col: str, out: str = "position",
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the 0-based rank of each row within its group by ``order_col``
    (a non-negative integer, unique within the group).

    Windows only ever span one block of ``block`` consecutive order values.
    """
    group_cols = list(group_cols)
    blk = F.floor(F.col(order_col) / F.lit(block))
    keyed = df.withColumn("_blk", blk)
    counts = keyed.groupBy(*group_cols, "_blk").agg(F.count("*").alias("_n"))
    w_prefix = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_prefix), F.lit(0))).drop("_n")
    w_local = Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
    return (keyed.join(offsets, [*group_cols, "_blk"])
            .withColumn(out, (F.col("_off") + F.row_number().over(w_local) - 1).cast("bigint"))
            .drop("_blk", "_off"))


def file_row_index(df: DataFrame, out: str = "row_idx") -> DataFrame:
    """0-based row position within each source file of a file scan.

    Rows of one file split keep their order inside a task, so a split's rows
    carry consecutive ``monotonically_increasing_id`` values; each split's
    offset is the row count of the file's earlier splits.
    """
    keyed = df.select("*", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.file_block_start").alias("_start"),
                      F.monotonically_increasing_id().alias("_mono"))
    splits = keyed.groupBy("_file", "_start").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    w = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return (keyed.join(splits, ["_file", "_start"])
            .withColumn(out, (F.col("_off") + F.col("_mono") - F.col("_first")).cast("bigint"))
            .withColumnRenamed("_file", "source_file")
            .drop("_start", "_mono", "_first", "_off"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, initial, out: str,
                       block: int = DEFAULT_BLOCK) -> DataFrame:
    """For each row, ``greatest(initial, max(value_col) over rows with a smaller
    order_col)``. ``order_col`` is a non-negative integer, unique per row."""
    keyed = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    blocks = keyed.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    # One row per block: the only unpartitioned window, over a table that is
    # smaller than the input by the block factor.
    w_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prior", F.max("_bmax").over(w_blocks)).drop("_bmax")
    w_in = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    best = F.greatest(F.lit(initial), F.col("_prior"), F.max(value_col).over(w_in))
    return keyed.join(blocks, "_blk").withColumn(out, best).drop("_blk", "_prior")


def kth_smallest(histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str,
                 rank_df: DataFrame, out: str, coarse_shift: int = 16) -> DataFrame:
    """Exact k-th smallest ``value_col`` (an integer) per group, from a histogram
    of (group, value, count) rows; k comes from ``rank_df`` (group columns and a
    1-based ``k``).

    Two counting passes over the histogram: per coarse bucket (value >>
    coarse_shift) to find the bucket holding the k-th value, then per value
    inside that bucket. A window never holds more than one group's buckets or
    one bucket's distinct values, however many rows the group has.
    """
    g = list(group_cols)
    v = F.col(value_col)
    bucketed = histogram.select(*g, v.alias("_v"), F.col(count_col).alias("_n"),
                                F.shiftright(v, coarse_shift).alias("_b"))
    bucket_counts = bucketed.groupBy(*g, "_b").agg(F.sum("_n").alias("_n"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    target = (bucket_counts.withColumn("_cum", F.sum("_n").over(w)).join(rank_df, g)
              .where((F.col("_cum") >= F.col("k")) & (F.col("_cum") - F.col("_n") < F.col("k")))
              .select(*g, "_b", (F.col("k") - (F.col("_cum") - F.col("_n"))).alias("_k")))
    fine = bucketed.join(target, [*g, "_b"])
    w2 = Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("_cum", F.sum("_n").over(w2))
    return (fine.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k")))
            .select(*g, F.col("_v").alias(out)))


def first_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], k: int,
                      out: str = "first") -> DataFrame:
    """Per group, an array of its first ``k`` rows by ``order_cols`` (unique per
    row), in order. Built from ``k`` rounds of ``min_by`` that each skip the rows
    already taken, so memory per group stays bounded by ``k`` however large the
    group is (a window or collect_list would hold the whole group)."""
    g, order = list(group_cols), list(order_cols)
    row = F.struct(*df.columns)
    taken = None
    remaining = df
    for i in range(k):
        pick = (remaining.groupBy(*g).agg(F.min_by(row, F.struct(*order)).alias("_r"))
                .select(*g, F.lit(i).alias("_i"), "_r"))
        taken = pick if taken is None else taken.unionByName(pick)
        if i + 1 < k:
            chosen = pick.select(*[F.col(f"_r.{c}").alias(c) for c in order])
            remaining = remaining.join(chosen, order, "left_anti")
    return (taken.groupBy(*g).agg(F.sort_array(F.collect_list(F.struct("_i", "_r"))).alias("_all"))
            .select(*g, F.transform("_all", lambda x: x["_r"]).alias(out)))


def _sorted_ranges(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """The rows cut into sorted ranges: ``_part`` numbers the range, ``_at`` orders all rows.

    Checkpointed, because range partitioning reads its input twice.
    """
    shared_dir(df.sparkSession)
    return (df.repartitionByRange(key, *order_cols).sortWithinPartitions(key, *order_cols)
            .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
            .withColumn("_part", F.shiftright("_at", 33)))


def _with_carried(ranges: DataFrame, key: str, value_col: str, own: Column, out: str) -> DataFrame:
    """``own``, a value found within a range, or else the last ``value_col`` of the key's ranges before it."""
    ends = ranges.where(F.col(value_col).isNotNull()).groupBy(key, "_part").agg(F.max_by(value_col, "_at").alias("_last"))
    parts = ranges.select(key, "_part").distinct().join(ends, [key, "_part"], "left")
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    return (ranges.withColumn("_own", own).join(parts, [key, "_part"], "left")
            .withColumn(out, F.coalesce("_own", "_before")).drop("_at", "_part", "_own", "_before"))


def overall_position(df: DataFrame, order_cols: Sequence[str], out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based rank of each row among all rows by ``order_cols`` (unique per row)."""
    ranges = _sorted_ranges(df, order_cols[0], order_cols[1:])
    counts = ranges.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    # One row per range.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    return (ranges.join(counts.select("_part", shift.alias("_shift")), "_part")
            .withColumn(out, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def previous_in_order(df: DataFrame, key: str, order_cols: Sequence[str], value_col: str, out: str) -> DataFrame:
    """Add ``out``: the ``value_col`` (never null) of the row before, among the rows of the same ``key`` (never null);
    null for the first. ``order_cols`` are unique per row.

    A window holds one sorted range of a key at most; the last value of each range is handed on to the next.
    """
    in_range = Window.partitionBy(key, "_part").orderBy("_at")
    return _with_carried(_sorted_ranges(df, key, order_cols), key, value_col, F.lag(value_col).over(in_range), out)


def latest_in_order(df: DataFrame, key: str, order_cols: Sequence[str], value_col: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value_col`` up to and including each row, among the rows of the same ``key``
    (never null). Rows without a value may tie in ``order_cols``. Works in ranges like ``previous_in_order``.
    """
    so_far = Window.partitionBy(key, "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return _with_carried(_sorted_ranges(df, key, order_cols), key, value_col, F.last(value_col, ignorenulls=True).over(so_far), out)
