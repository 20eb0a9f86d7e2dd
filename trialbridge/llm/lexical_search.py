"""Ranked search over a corpus by bit-sliced Bloom signatures.

The index keeps a signature per document, stored by bit: a slice holds one bit
of every document in a block. The slices of a term, combined, tell which
documents may hold it, and never miss one. A term that occurs 2, 4, 8, ... times
is entered again for each, so the slices also bound how often it occurs.
Weighted and summed over a query's terms they bound each document's score from
above. Only documents whose bound reaches the best scores found so far are read
again and scored exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialbridge.llm.text import GOLDEN, byte_values, documents_of, mix, pack, row_groups, saved, unpack, utf8, word_hashes

#: Signature bits per entry, slices per entry, and text bytes in one block.
ENTRY_BITS, SLICES = 16, 6
BLOCK_BYTES = 4 << 20
#: Documents scored first, for each one asked for: of those with the highest bounds, some turn out to lack a rare term.
FIRST = 5
#: Query text handled in one pass over the index, and the numbers summed at once.
QUERY_BYTES = 1 << 20
SUM_SIZE = 1 << 22
#: Scores count in billionths; a term's share rises with its frequency and falls with the document's length.
SCALE, FLAT, LENGTH_SHARE = 1_000_000_000, 25, 75
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

INDEX = "docs binary, lengths binary, bits long, slices binary, terms binary, holding binary, n_docs long, n_terms long"


def not_terms() -> np.ndarray:
    """Which bytes separate terms: all ASCII characters but letters and digits."""
    out = np.arange(256) < 128
    for a, z in (b"09", b"AZ", b"az"):
        out[a:z + 1] = False
    return out


def term_places(terms: np.ndarray, times: int, bits: int) -> np.ndarray:
    """The slices of each term entered for occurring ``2 ** times`` times; one row per slice."""
    key = mix(terms + np.uint64(times * GOLDEN % (1 << 64)))
    step = key >> np.uint64(32) | np.uint64(1)
    return np.stack([(key + np.uint64(i) * step) % np.uint64(bits) for i in range(SLICES)]).astype(np.int64)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values, separator = byte_values(True), not_terms()
    schema = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.int64()) for f in INDEX.split(", ")])
    for whole in batches:
        for a, z in row_groups(utf8(whole.column("text"))[1], BLOCK_BYTES):
            batch = whole.slice(a, z - a)
            ids = batch.column("doc_id").to_numpy()
            words, cuts = word_hashes(*utf8(batch.column("text")), values, separator)
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                words[i:j].sort()
            lengths = np.diff(cuts)
            doc = np.repeat(np.arange(len(ids)), lengths)
            first = np.ones(len(words), bool)
            first[1:] = (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])
            times = np.diff(np.flatnonzero(first), append=len(words))
            words, doc = words[first], doc[first]
            log = np.frexp(times)[1]
            # Documents with about as many entries share a block, so that one size of signature fits all of it.
            size = np.frexp(np.maximum(np.bincount(doc, log, len(ids)) - 1, 0))[1]
            for s in np.unique(size[lengths > 0]).tolist():
                own = np.flatnonzero((size == s) & (lengths > 0))
                bits = ENTRY_BITS << s
                column = np.full(len(ids), -1)
                column[own] = np.arange(len(own))
                mine = column[doc] >= 0
                entries, at, top = words[mine], column[doc[mine]], log[mine]
                slices = np.zeros((bits, len(own)), bool)
                for k in range(int(top.max())):
                    slices[term_places(entries[top > k], k, bits), at[top > k]] = True
                terms, holding = np.unique(entries, return_counts=True)
                yield pa.RecordBatch.from_pylist([{
                    "docs": pack(ids[own]), "lengths": pack(lengths[own]), "bits": bits,
                    "slices": np.packbits(slices, axis=1).tobytes(), "terms": pack(np.diff(terms, prepend=np.uint64(0))),
                    "holding": pack(holding.astype(np.uint32)), "n_docs": len(own), "n_terms": int(lengths[own].sum())}],
                    schema)


def build_index(docs: DataFrame) -> DataFrame:
    """The signatures of all documents with at least one term, one row per block, and which terms a block holds."""
    return saved(documents_of(docs).mapInArrow(_indexed, INDEX))


@dataclass
class Queries:
    """A block of queries: their words, and the distinct terms with weights that all of them share."""

    words: list[Counter[bytes]]
    terms: np.ndarray
    weights: np.ndarray
    #: For each query and each of its words: the term, how often it occurs, and where the query's words start.
    term: np.ndarray
    count: np.ndarray
    start: np.ndarray
    by_word: dict[bytes, int]
    n_docs: int
    n_terms: int

    def length_share(self, lengths: np.ndarray) -> np.ndarray:
        """How much each document's length dampens its terms: 100 for one of average length."""
        return np.array([FLAT + LENGTH_SHARE * n * self.n_docs // self.n_terms for n in lengths.tolist()], np.int64)


def term_share(times: int, damping: np.ndarray | int) -> np.ndarray | int:
    """What a term that occurs so many times adds to a score, per unit of its weight."""
    return SCALE * times // (1000 * times + 8 * damping)


def _hash(words: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b" ".join(words), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), byte_values(True), not_terms())[0]


def prepare(texts: list[str | None], index: DataFrame) -> Queries:
    """Looks up how many documents hold each term of the queries, and weighs it by that."""
    words = [Counter(TERM.findall((t or "").encode().lower())) for t in texts]
    distinct = sorted(set().union(*words)) if words else []
    hashes = _hash(distinct)
    terms = np.sort(hashes)

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, counts in zip(batch.column("terms").to_pylist(), batch.column("holding").to_pylist(), strict=True):
                own = np.cumsum(unpack(own, np.uint64), dtype=np.uint64)
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                found = np.flatnonzero(own[at] == terms)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(unpack(counts, np.uint32)[at[found]], pa.int64())],
                                                 ["term", "n"])

    total = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total["docs"] or 0, total["terms"] or 1
    held = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "holding").mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row["term"]] = row["n"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    place = dict(zip(distinct, np.searchsorted(terms, hashes).tolist(), strict=True))
    flat = [(place[w], n) for own in words for w, n in own.items()]
    term, count = np.array(flat, np.int64).reshape(-1, 2).T
    return Queries(words, terms, weights, term, count, np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(int),
                   place, n_docs, n_terms)


def score_bounds(block: dict, queries: Queries) -> np.ndarray:
    """The highest score that each document of a block can have, one row per query."""
    docs = len(unpack(block["docs"], np.int64))
    slices = np.frombuffer(block["slices"], np.uint8).reshape(block["bits"], -1)
    damping = queries.length_share(unpack(block["lengths"], np.int64))
    out = np.zeros((len(queries.words), docs), np.int64)
    maybe = np.full((len(queries.terms), slices.shape[1]), 255, np.uint8)
    times, below = 0, np.zeros(docs, np.int64)
    while True:
        maybe &= np.bitwise_and.reduce(slices[term_places(queries.terms, times, block["bits"])], axis=0)
        if not maybe.any():
            return out
        share = term_share((2 << times) - 1, damping)
        held = np.unpackbits(maybe, axis=1, count=docs) * queries.weights.astype(np.int32)[:, None]
        rows = np.flatnonzero(maybe.any(axis=1)[queries.term])
        for a in range(0, len(rows), max(1, SUM_SIZE // docs)):
            part = rows[a:a + max(1, SUM_SIZE // docs)]
            query = np.searchsorted(queries.start, part, "right") - 1
            starts = np.flatnonzero(np.diff(query, prepend=-1))
            sums = np.add.reduceat(held[queries.term[part]] * queries.count[part].astype(np.int32)[:, None], starts, axis=0)
            out[query[starts]] += sums * (share - below)
        times, below = times + 1, share


BOUNDS = "query int, doc_id long, bound long"


def _rows(query: np.ndarray, docs: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(docs, pa.int64()), pa.array(bound, pa.int64())],
                                      ["query", "doc_id", "bound"])


def highest_bounds(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """For each query the documents with the ``k`` highest bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries.words), k), np.int64)
        docs = np.zeros((len(queries.words), k), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                bound = np.concatenate([best, score_bounds(block, queries)], axis=1)
                own = np.broadcast_to(unpack(block["docs"], np.int64), (len(best), bound.shape[1] - k))
                top = np.argpartition(-bound, k - 1, axis=1)[:, :k]
                docs = np.take_along_axis(np.concatenate([docs, own], axis=1), top, axis=1)
                best = np.take_along_axis(bound, top, axis=1)
        query, at = np.nonzero(best)
        yield _rows(query, docs[query, at], best[query, at])

    found = index.select("docs", "lengths", "bits", "slices").mapInArrow(run, BOUNDS)
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def not_excluded(index: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """For each query all documents that may score at least ``least``, which is one number per query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                bound = score_bounds(block, queries)
                query, at = np.nonzero(bound >= np.maximum(least, 1)[:, None])
                yield _rows(query, unpack(block["docs"], np.int64)[at], bound[query, at])

    return index.select("docs", "lengths", "bits", "slices").mapInArrow(run, BOUNDS)


def exact_scores(docs: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the candidates with a score above 0, from the documents' whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = queries.weights.tolist()
        for batch in batches:
            found = []
            for doc, text, asked in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "queries")), strict=True):
                times = Counter(TERM.findall((text or "").encode().lower()))
                damping = int(queries.length_share(np.array([times.total()]))[0])
                share = {w: weights[queries.by_word[w]] * term_share(n, damping) for w, n in times.items() if w in queries.by_word}
                for q in asked:
                    score = sum(n * share.get(w, 0) for w, n in queries.words[q].items())
                    if score:
                        found.append((q, doc, score))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1]), pa.array(columns[2])],
                                             ["query", "doc_id", "score"])

    asked = saved(candidates.groupBy("doc_id").agg(F.collect_list("query").alias("queries")))
    return docs.join(asked, "doc_id").mapInArrow(run, "query int, doc_id long, score long")


def _query_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size > QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each item (``item_id``, ``text``), whose whole text is the query.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by ``doc_id``. Terms are runs
    of letters, digits and non-ASCII characters, A-Z as a-z. A document without a common term is never returned, so an
    item may have fewer than ``k`` rows, or none if it has no term. Of items that repeat an ``item_id`` the smallest
    text counts; those without one are left out. Queries are handled in blocks of about a million characters, so
    neither the driver nor a task holds more than one block. How many documents hold a term is counted by 64-bit hashes.
    """
    spark = docs.sparkSession
    rows, index = documents_of(docs), build_index(docs)
    id_type = items.schema["item_id"].dataType.simpleString()
    items = items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.min("text").alias("text"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    results = [spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")]
    for block in _query_blocks(items):
        queries = prepare([text for _, text in block], index)
        ranked = F.row_number().over(order).alias("rank")
        likely = exact_scores(rows, highest_bounds(index, queries, FIRST * k), queries).select("query", "score", ranked)
        least = np.zeros(len(block), np.int64)
        for row in likely.where(F.col("rank") == k).collect():
            least[row["query"]] = row["score"]
        scores = exact_scores(rows, not_excluded(index, queries, least), queries)
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query int, item_id {id_type}")
        best = scores.select("*", ranked).where(F.col("rank") <= k)
        results.append(saved(best.join(ids, "query").select("item_id", "rank", "doc_id", "score")))
    out = results[0]
    for found in results[1:]:
        out = out.unionByName(found)
    return out
