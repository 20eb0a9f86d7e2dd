"""A Merkle manifest of a dataset: one root digest, and a proof for each row.

The rows of each group form a tree of runs of eight; the groups' roots form one
more tree above them. Aligned builders take 4,096 neighbouring leaves each and
append the nodes to a log in the order in which they complete: every node right
after the subtrees below it. A node's place in that log follows from the subtree
sizes alone, so a proof reads its siblings from computed places. The builders'
last nodes are the leaves of the next tier, until one node per tree is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialbridge.llm.text import saved

#: Children of a node, and levels that one builder adds above its leaves.
FAN, LEVELS = 8, 4
SEGMENT = FAN ** LEVELS
#: Stands for the node itself among its siblings in a step of a proof.
OWN = "*"

SEGMENTS = "tree string, segment long, leaves long, levels int, log binary, root binary, ids array<long>, held binary"
PROOFS = "tree string, place long, doc_id long, leaf string, held string, subroot string, root string, proof array<string>"


def row_digest(*values: F.Column | str) -> F.Column:
    """SHA-256 of a row: each value as text behind its length in bytes and a colon, null as a hyphen."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's ``place`` in its ``tree`` by ``order``, and the number of its ``leaves``.

    Ranges of sorted rows are counted, so no tree has to pass through one task.
    """
    placed = saved(saved(rows).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    counts = placed.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("leaves"))
    return (placed.withColumn("part", part).join(counts, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def levels_of(leaves: int) -> int:
    """Levels that a builder adds: up to the root if the whole tree fits in one segment."""
    levels = 0
    while levels < LEVELS and FAN ** levels < leaves:
        levels += 1
    return levels


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` in the order in which they complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        runs[level].append(node)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(sha256("".join(run).encode()).hexdigest(), level + 1)

    for leaf in leaves:
        add(leaf, 0)
        level = 0
        while level < levels and len(runs[level]) == FAN:
            close(level)
            level += 1
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def places(level: int, leaves: int, levels: int) -> np.ndarray:
    """Where the nodes of a level stand in the log: behind all that completes with or before their last leaf."""
    nodes = -(-leaves // FAN ** level)
    last = np.minimum(np.arange(1, nodes + 1) * FAN ** level, leaves)
    below = sum(-(-last // FAN ** m) for m in range(level + 1))
    return below + sum((last - 1) // FAN ** m for m in range(level + 1, levels + 1)) - 1


def _built(rows: pa.Table) -> pa.Table:
    """The segment of one builder, as one row."""
    rows = rows.sort_by("place")
    leaves, place = rows["leaves"][0].as_py(), rows["place"][0].as_py()
    levels = levels_of(leaves)
    log = append_log([d.hex() for d in rows["node"].to_pylist()], levels)
    return pa.table({
        "tree": pa.array([rows["tree"][0].as_py()], pa.string()), "segment": pa.array([place // SEGMENT], pa.int64()),
        "leaves": pa.array([leaves], pa.int64()), "levels": pa.array([levels], pa.int32()),
        "log": pa.array([bytes.fromhex("".join(log))], pa.binary()),
        "root": pa.array([bytes.fromhex(log[-1])], pa.binary()),
        "ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
        "held": pa.array([b"".join(rows["held"].to_pylist())], pa.binary())})


def tiers(leaves: DataFrame) -> list[DataFrame]:
    """The log of a forest (``tree``, ``place``, ``leaves``, ``doc_id``, ``node``, ``held``), lowest tier first."""
    out: list[DataFrame] = []
    largest = SEGMENT + 1
    while largest > SEGMENT:
        out.append(saved(leaves.groupBy("tree", F.floor(F.col("place") / SEGMENT)).applyInArrow(_built, SEGMENTS)))
        largest = out[-1].agg(F.max("leaves")).first()[0] or 0
        leaves = out[-1].select("tree", F.col("segment").alias("place"), F.lit(None).cast("long").alias("doc_id"),
                                F.ceil(F.col("leaves") / SEGMENT).alias("leaves"), F.col("root").alias("node"),
                                F.col("root").alias("held"))
    return out


def _steps(nodes: list[str]) -> list[str]:
    """For each node of a level the nodes of its run, in order, itself as ``OWN``."""
    out = []
    for a in range(0, len(nodes), FAN):
        run = nodes[a:a + FAN]
        out += ["".join([*run[:k], OWN, *run[k + 1:]]) for k in range(len(run))]
    return out


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in PROOFS.split(", ")]
    for batch in batches:
        for row in batch.to_pylist():
            log, ids, levels = row["log"].hex(), row["ids"], row["levels"]
            n = len(ids)
            steps: list[str] = []
            use = np.zeros((n, levels + len(row["above"])), np.int32)
            for level in range(levels):
                nodes = [log[64 * p:64 * p + 64] for p in places(level, n, levels).tolist()]
                use[:, level] = len(steps) + np.arange(n) // FAN ** level
                steps += _steps(nodes)
            use[:, levels:] = len(steps) + np.arange(len(row["above"]))
            proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * use.shape[1]),
                                             pa.array(steps + row["above"], pa.string()).take(pa.array(use.ravel())))
            held = row["held"].hex()
            leaf = [log[64 * p:64 * p + 64] for p in places(0, n, levels).tolist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["tree"]] * n, pa.string()), pa.array(row["segment"] * SEGMENT + np.arange(n)),
                pa.array(ids, pa.int64()), pa.array(leaf), pa.array([held[64 * i:64 * i + 64] for i in range(n)]),
                pa.array([row["subroot"]] * n, pa.string()), pa.array([row["top"]] * n, pa.string()), proof], names)


def proofs(log: list[DataFrame], above: DataFrame) -> DataFrame:
    """A proof for each leaf of a forest, given its trees' own (``tree``, ``subroot``, ``top``, ``above``)."""
    above = above.withColumn("segment", F.lit(0).cast("long"))
    for tier in reversed(log):
        found = tier.join(above, ["tree", "segment"]).mapInArrow(_proofs, PROOFS)
        above = found.select("tree", F.col("place").alias("segment"), "subroot", F.col("root").alias("top"),
                             F.col("proof").alias("above"))
    return found


def merkle_manifest(rows: DataFrame) -> DataFrame:
    """A proof for every row of ``rows``: ``tree`` (its group), ``doc_id``, ``leaf`` (its digest, see
    ``row_digest``) and ``held`` (its digest as found later, to be checked; null: not looked at again).

    Returns ``doc_id``, ``leaf``, ``held``, ``subroot`` (of the group), ``root`` (of the dataset) and ``proof``, the
    steps from leaf to root (see ``fold_proof``). Groups are in byte order of their name, null first;
    the leaves of a group by ``doc_id``, null first. Rows that repeat are leaves of their own. An empty table
    has no root and gives no row.
    """
    # A prefix keeps the null group apart from the one named ''.
    leaves = rows.select(F.coalesce(F.concat(F.lit("+"), F.col("tree").cast("string")), F.lit("")).alias("tree"),
                         F.col("doc_id").cast("long").alias("doc_id"), F.unhex("leaf").alias("node"),
                         F.unhex(F.coalesce("held", "leaf")).alias("held"))
    groups = tiers(numbered(leaves, "doc_id", "node", "held"))
    roots = saved(numbered(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node")),
                           "name"))
    dataset = tiers(roots.select("tree", "place", "leaves", F.lit(None).cast("long").alias("doc_id"), "node",
                                 F.col("node").alias("held")))
    top = dataset[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.lower(F.hex("root")).alias("top"),
                             F.array().cast("array<string>").alias("above"))
    above = proofs(dataset, top).select("place", F.col("leaf").alias("subroot"), F.col("root").alias("top"),
                                        F.col("proof").alias("above"))
    named = roots.select("place", F.col("name").alias("tree")).join(above, "place").drop("place")
    return proofs(groups, named).select("doc_id", "leaf", "held", "subroot", "root", "proof")


def fold_proof(leaf: F.Column, proof: F.Column) -> F.Column:
    """The root that follows from a leaf and its proof: each step hashes the node among its siblings."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def siblings(proof: F.Column) -> F.Column:
    """All sibling digests of a proof, from leaf to root and left to right, as one text."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))
