"""Manifest proofs against a tree built whole, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from trialbridge.llm.merkle_manifest import append_log, fold_proof, merkle_manifest, places, row_digest

SCHEMA = "tree string, doc_id long, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(level: list[str]) -> str:
    while len(level) > 1:
        level = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0]


def test_places_follow_from_subtree_sizes():
    for leaves, levels in ((1, 0), (1, 2), (8, 1), (9, 2), (64, 2), (100, 3), (513, 4)):
        level = [f"{i:064d}" for i in range(leaves)]
        log = append_log(level, levels)
        for n in range(levels + 1):
            assert [log[p] for p in places(n, leaves, levels)] == level
            level = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)]


def test_proofs_lead_to_the_root(spark):
    # More rows than one builder takes, small groups, a group without and one with an empty name, repeats and nulls.
    rows = [("en", i * 3, f"Text {i}") for i in range(4700)] + [("fr", 5, "é"), (None, 1, None), ("", 2, ""), ("", 2, "")]
    rows += [("de", i, "x") for i in range(9)] + [("de", None, "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    altered = F.when(F.col("doc_id") % 2 == 0, row_digest("doc_id", F.lower("text")))
    out = merkle_manifest(docs.select("tree", "doc_id", row_digest("doc_id", "text").alias("leaf"), altered.alias("held")))
    got = out.withColumns({"own": fold_proof(F.col("leaf"), F.col("proof")),
                           "folded": fold_proof(F.col("held"), F.col("proof"))}).collect()
    names = [None, "", "de", "en", "fr"]
    groups = [[row(i, t) for _, i, t in sorted((r for r in rows if r[0] == name), key=lambda r: (r[1] is not None, r[1] or 0))]
              for name in names]
    subroots = [root_of(g) for g in groups]
    assert len(got) == len(rows)
    assert {(r.leaf, r.subroot) for r in got} == {(leaf, s) for g, s in zip(groups, subroots, strict=True) for leaf in g}
    assert {r.root for r in got} == {r.own for r in got} == {root_of(subroots)}
    assert all((r.folded == r.root) == (r.held == r.leaf) for r in got)
    assert sum(r.held != r.leaf for r in got) == 2350


def test_single_and_missing_rows(spark):
    one = spark.createDataFrame([("en", 1, "a")], SCHEMA)
    made = one.select("tree", "doc_id", row_digest("text").alias("leaf"), F.lit(None).cast("string").alias("held"))
    (only,) = merkle_manifest(made).collect()
    assert only.leaf == only.held == only.subroot == only.root == row("a") and list(only.proof) == []
    assert merkle_manifest(made.limit(0)).collect() == []
