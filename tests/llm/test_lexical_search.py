"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from trialbridge.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs: dict[int, str | None], items: dict[str, str | None], k: int) -> set[tuple]:
    held = {i: Counter(terms(t)) for i, t in docs.items()}
    held = {i: c for i, c in held.items() if c}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    holding, out = Counter(w for c in held.values() for w in c), set()
    for item, text in items.items():
        scores = []
        for i, c in held.items():
            damping = 25 + 75 * c.total() * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                                * (10 ** 9 * c[w] // (1000 * c[w] + 8 * damping)) for w in terms(text)), i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(s for s in scores if s[0])[:k])}
    return out


def made_docs() -> dict[int, str | None]:
    rng = random.Random(3)
    words = ["the", "of", "été", "Ünit", "x1", *(f"Word{i}" for i in range(400))]
    weights = [300 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([0, 3, 20, 20, 60, 400]))) for _ in range(150)]
    return dict(enumerate([*texts, *texts[:20], None, "", " .,-", "été-ÉTÉ_été", "word7 " * 5000, "rare"], 10))


def test_ranks_like_scoring_every_document(spark):
    docs = made_docs()
    items = {"a": "The word7 of WORD9, word9 x1", "b": "rare", "c": None, "d": "... ", "e": "nowhere at all",
             "f": docs[12], "g": "été ünit word250 word251 word252", "h": "Word1"}
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs.items()], "doc_id long, text string, query int, rank int")
    asked = spark.createDataFrame([*items.items()], "item_id string, text string")
    for k in (10, 3):
        got = search(table.repartition(5), asked, k)
        assert {tuple(r) for r in got.collect()} == ranked(docs, items, k)
    assert {tuple(r) for r in search(table.unionByName(table), asked.unionByName(asked), 3).collect()} == ranked(docs, items, 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a")], "item_id int, text string")
    assert [tuple(r) for r in search(docs, items).select("item_id", "rank", "doc_id").collect()] == [(7, 1, 1)]
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
    assert search(docs, items.withColumn("text", items["text"].substr(5, 1))).collect() == []
