"""Filtering captures of web pages by block and allow lists as they stood when each page was fetched.

List changes become validity intervals. A capture then meets all entries for its
address that were in force at its fetch time in one equality join with a time
condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"
PATH = r"^[^:]+://[^/?#]*(/[^?#]*)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """From dated changes (``list``, ``pattern``, ``action`` 'add' or 'remove', ``changed_at``) to intervals:
    ``list``, ``pattern``, ``valid_from``, ``valid_to`` (exclusive; null: still in force).

    Of changes at one instant a removal counts. Repeated additions extend nothing. Rows with a null are left out.
    """
    rows = changes.select("list", F.lower("pattern").alias("pattern"), "action", "changed_at").dropna()
    net = rows.groupBy("list", "pattern", "changed_at").agg(F.bool_and(F.col("action") == "add").alias("on"))
    order = Window.partitionBy("list", "pattern").orderBy("changed_at")
    turns = (net.withColumn("was", F.lag("on", 1, False).over(order)).where(F.col("on") != F.col("was"))
             .withColumn("valid_to", F.lead("changed_at").over(order)))
    return turns.where("on").select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def address_patterns(url: F.Column) -> F.Column:
    """All patterns that cover an address: its host and every parent domain, alone and with each leading path."""
    host = F.lower(F.regexp_extract(url, HOST, 1))
    labels = F.split(F.regexp_replace(host, r"\.+$", ""), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, PATH, 1)), "/"), lambda s: s != "")
    leading = F.transform(steps, lambda _, i: F.array_join(F.slice(steps, F.lit(1), i + 1), "/"))
    paths = F.flatten(F.transform(domains, lambda d: F.transform(leading, lambda p: F.concat(d, F.lit("/"), p))))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def evaluate_captures(captures: DataFrame, changes: DataFrame, allow_list: str = "allow") -> DataFrame:
    """Each capture (``page_id``, ``url``, ``fetched_at``) judged by the entries in force when it was fetched.

    Returns ``page_id``, ``url``, ``fetched_at``, ``matches`` (``list`` and
    ``pattern`` of each such entry, sorted) and ``blocked``: the longest
    pattern decides; an entry of ``allow_list`` wins a tie. A capture
    without a readable address or fetch time matches nothing. Captures that
    repeat in all three columns give one row.
    """
    keys = ["page_id", "url", "fetched_at"]
    rows = captures.select(*keys).distinct()
    intervals = validity_intervals(changes)
    met = (rows.select(*keys, F.explode(address_patterns(F.col("url"))).alias("pattern")).join(intervals, "pattern")
           .where((F.col("valid_from") <= F.col("fetched_at"))
                  & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))))
    rank = F.struct(F.length("pattern"), F.col("list") == allow_list)
    judged = met.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct("list", "pattern"))).alias("matches"),
                                    F.max_by(F.col("list") != allow_list, rank).alias("blocked"))
    # Captures that match nothing need no join: they come from one more row for each capture.
    none = rows.select(*keys, F.array().cast(judged.schema["matches"].dataType).alias("matches"), F.lit(None).cast(
        "boolean").alias("blocked"))
    return (judged.unionByName(none).groupBy(*keys)
            .agg(F.max("matches").alias("matches"), F.coalesce(F.max("blocked"), F.lit(False)).alias("blocked")))
