"""User directories of both systems: keys, overlap, merges and near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialbridge.functions.text import clean, email_key
from trialbridge.session import shared_dir


def user_directory_snapshot(user_account: DataFrame) -> DataFrame:
    """User name and e-mail of every account, unfiltered."""
    return user_account.select("system", "user_name__v", "user_email__v")


def distinct_user_keys(user_account: DataFrame, key_col: str = "user_name__v") -> DataFrame:
    """Distinct stripped user names per system; '' is a key, case is kept.

    A directory without the key column holds no keys.
    """
    if key_col not in user_account.columns:
        return user_account.select("system", F.lit("").alias("user_key")).where(F.lit(False))
    return user_account.select("system", clean(key_col).alias("user_key")).distinct()


def directory_flags(keys: DataFrame) -> DataFrame:
    """One row per user key: whether each system holds it."""
    return (keys.groupBy("user_key")
            .agg(F.bool_or(F.col("system") == "CDMS").alias("in_cdms"),
                 F.bool_or(F.col("system") == "CTMS").alias("in_ctms")))


def directory_overlap(user_account: DataFrame) -> DataFrame:
    """Per key: in which systems it exists, how many accounts use it, and whether
    it exists in one system only while the other holds a letter-case variant."""
    keyed = user_account.select("system", clean("user_name__v").alias("user_key"))
    per_key = (keyed.groupBy("user_key")
               .agg(F.bool_or(F.col("system") == "CDMS").alias("in_cdms"),
                    F.bool_or(F.col("system") == "CTMS").alias("in_ctms"),
                    F.count("*").alias("accounts")))
    lowered = (per_key.select(F.lower("user_key").alias("lk"), "in_cdms", "in_ctms")
               .groupBy("lk").agg(F.bool_or("in_cdms").alias("lk_cdms"), F.bool_or("in_ctms").alias("lk_ctms")))
    case_variant = ((F.col("in_cdms") & ~F.col("in_ctms") & F.col("lk_ctms"))
                    | (F.col("in_ctms") & ~F.col("in_cdms") & F.col("lk_cdms")))
    return (per_key.join(lowered, F.lower(per_key["user_key"]) == lowered["lk"])
            .select("user_key", "in_cdms", "in_ctms", "accounts", case_variant.alias("case_variant")))


def directory_entries(user_account: DataFrame) -> DataFrame:
    """Directory rows as merge input: key, the fields kept, and one account each."""
    return user_account.select("system", clean("user_name__v").alias("user_key"), "id", "user_email__v",
                               "status__v", "snapshot_at", F.lit(1).cast("bigint").alias("accounts"))


def latest_account_snapshots(entries: DataFrame) -> DataFrame:
    """Per account id: its entry in the latest snapshot."""
    row = F.struct(*entries.columns)
    return entries.groupBy("id").agg(F.max_by(row, F.struct("snapshot_at", row)).alias("r")).select("r.*")


def pick_current_account(entries: DataFrame) -> DataFrame:
    """Per (system, user key): the entry of the latest snapshot, then largest id;
    ``accounts`` adds up the entries folded in."""
    return (entries.groupBy("system", "user_key")
            .agg(F.max_by(F.struct("id", "user_email__v", "status__v", "snapshot_at"), F.struct("snapshot_at", "id"))
                 .alias("r"), F.sum("accounts").alias("accounts"))
            .select("system", "user_key", "r.id", "r.user_email__v", "r.status__v", "r.snapshot_at", "accounts"))


def user_directory_current(user_account: DataFrame) -> DataFrame:
    """One current account per (system, user key): latest snapshot, then largest id."""
    return pick_current_account(directory_entries(user_account)).drop("snapshot_at")


def _shortened(text: str) -> F.Column:
    """Hashes of a text: whole (position 0), then without its 1st, 2nd, ... character."""
    s = F.col(text)
    return F.transform(F.sequence(F.lit(0), F.length(s)),
                       lambda i: F.xxhash64(F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 30)))))


def _close_forms(forms: DataFrame) -> DataFrame:
    """Pairs of different ``form`` ids whose ``lowered`` texts are probably one edit apart; none that are get lost.

    Candidates come from exact joins, never from comparing all pairs: texts that are equal once each lacks the
    character at the same position (one replaced), or once the longer one lacks a character (one inserted).
    Few shortened texts occur in two forms, so the others are dropped before anything is joined.
    """
    found = forms.select("form", F.posexplode(_shortened("lowered")).alias("removed", "hash"))
    same_hash = Window.partitionBy("hash")
    shared = (found.withColumns({"_first": F.min("form").over(same_hash), "_last": F.max("form").over(same_hash)})
              .where("_first < _last").select("form", "removed", "hash").checkpoint())
    one = shared.withColumnRenamed("form", "form_a")
    other = shared.withColumnRenamed("form", "form_b").hint("merge")
    replaced = one.where("removed > 0").join(other, ["hash", "removed"]).where("form_a < form_b")
    inserted = one.where("removed = 0").join(other.where("removed > 0").drop("removed"), "hash").where("form_a != form_b")
    return replaced.select("form_a", "form_b").unionByName(
        inserted.select(F.least("form_a", "form_b").alias("form_a"), F.greatest("form_a", "form_b").alias("form_b"))).distinct()


def near_duplicate_user_keys(keys: DataFrame) -> DataFrame:
    """Pairs of different keys whose lower-cased forms are equal or one edit apart."""
    shared_dir(keys.sparkSession)
    # One row per lower-cased form with the keys written that way. Written once, because its ids must not change.
    forms = (keys.where(F.col("user_key") != "").groupBy("user_key").agg(F.collect_set("system").alias("systems"))
             .groupBy(F.lower("user_key").alias("lowered")).agg(F.collect_list(F.struct("user_key", "systems")).alias("keys"))
             .withColumn("form", F.monotonically_increasing_id()).checkpoint())
    same = (forms.where(F.size("keys") > 1).select(F.explode("keys").alias("a"), "keys")
            .select("a", F.explode("keys").alias("b"), F.lit(0).alias("distance")).where("a.user_key < b.user_key"))
    # Merge joins: the size of checkpointed rows is only guessed, and a broadcast of all forms passes through the driver.
    a, b = (forms.select(F.col("form").alias(f"form_{x}"), F.col("lowered").alias(f"lowered_{x}"), F.col("keys").alias(f"keys_{x}"))
            .hint("merge") for x in "ab")
    close = (_close_forms(forms).join(a, "form_a").join(b, "form_b").where(F.levenshtein("lowered_a", "lowered_b") == 1)
             .select(F.explode("keys_a").alias("a"), "keys_b").select("a", F.explode("keys_b").alias("b"), F.lit(1).alias("distance")))
    return same.unionByName(close).select(
        F.least("a.user_key", "b.user_key").alias("key_a"), F.greatest("a.user_key", "b.user_key").alias("key_b"), "distance",
        F.arrays_overlap("a.systems", "b.systems").alias("same_system"))


def identity_edges(user_account: DataFrame) -> DataFrame:
    """Edges of the person-identity graph: an account's user-name key and e-mail key."""
    return user_account.select(email_key("user_name__v").alias("a"), email_key("user_email__v").alias("b"))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    Each round is two joins and a grouped min: every node takes the smallest
    label among itself and its neighbours, then jumps to its label's label
    (pointer jumping), so long chains collapse in a logarithmic number of
    rounds. No component is ever gathered in one task. Lineage is cut with
    ``checkpoint()`` in the shared checkpoint folder every round; the loop
    stops when no label changes.
    """
    shared_dir(spark)
    und = (edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
           .where(F.col("a") != F.col("b")).distinct().checkpoint())
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:
        proposals = (und.join(labels.withColumnRenamed("node", "a"), "a")
                     .select(F.col("b").alias("node"), "label"))
        hop = labels.unionByName(proposals).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (hop.join(hop.select(F.col("node").alias("label"), F.col("label").alias("_up")), "label", "left")
                  .select("node", F.least("label", F.coalesce("_up", "label")).alias("label")))
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    return labels


def person_identity_components(spark: SparkSession, user_account: DataFrame, study_person: DataFrame) -> DataFrame:
    """Group e-mail and user-name keys of one person by linking them transitively."""
    edges = identity_edges(user_account).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = (user_account.select(email_key("user_name__v").alias("node"))
             .unionByName(user_account.select(email_key("user_email__v").alias("node")))
             .unionByName(study_person.select(email_key("email__clin").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    labels = connected_components(spark, nodes, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("key"), F.col("label").alias("component"), "size")
