"""Removing passages that an earlier document, or an earlier place, already holds.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Hashes
travel in sorted, packed blocks (one per input chunk and hash range) instead of
one row each, together with the document and word where the window starts. The
task of a hash range finds the first place of each hash; the other places are
grouped by document, where overlapping windows merge into maximal removal
intervals. What is shuffled grows in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge.llm.text import (GOLDEN, byte_values, documents_of, mix, pack, powers, separators, unpack, utf8,
                                  word_hashes)

#: Words that one chunk gathers before it is sorted and sent.
CHUNK_WORDS = 1 << 21
#: Text bytes whose windows one hash range holds, on average.
RANGE_BYTES = 16 << 20
#: Base of the second hash, of which 16 bits are kept.
SECOND = 0xD1342543DE82EF95

#: Blocks of ``n`` window starts. With hashes, ``part`` is a hash range; without, the places are to be removed and
#: ``part`` is a range of document hashes.
BLOCKS = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("hashes", pa.binary()), ("checks", pa.binary()),
                    ("docs", pa.binary()), ("starts", pa.binary())])
PLACES = pa.schema([BLOCKS.field(c) for c in ("part", "n", "docs", "starts")])


def _squeezed(values: np.ndarray, steps: bool = False) -> bytes:
    """Compressed integers, or the steps between them."""
    return pa.compress(pack(np.diff(values, prepend=values.dtype.type(0)) if steps else values), "zstd", asbytes=True)


def _restored(data: bytes, n: int, kind: type, steps: bool = False) -> np.ndarray:
    values = unpack(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)
    return np.cumsum(values, dtype=kind) if steps else values


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _rolled(words: np.ndarray, window: int, base: int) -> np.ndarray:
    """A hash of every ``window`` consecutive words."""
    n = max(0, len(words) - window + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(base, len(words)), out=sums[1:])
    return mix((sums[window:] - sums[:-window])[:n] * powers(pow(base, -1, 1 << 64), n)) if n else words[:0]


def _removals(docs: np.ndarray, starts: np.ndarray, parts: int) -> list[dict]:
    """Places to remove, one block per range of document hashes."""
    part = _part(mix(docs), parts)
    order = np.lexsort((starts, docs, part))
    part, docs, starts = part[order], docs[order], starts[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    return [{"part": int(part[a]), "n": int(z - a), "docs": _squeezed(docs[a:z], True),
             "starts": _squeezed(starts[a:z], True)} for a, z in zip(cuts[:-1], cuts[1:], strict=True)]


def _chunk_blocks(ids: list[int], hashes: list[np.ndarray], window: int, parts: int) -> pa.RecordBatch:
    """Blocks of one chunk: the first place of each hash per hash range, and the places that repeat within it."""
    order = np.argsort(ids, kind="stable")
    words = np.concatenate([hashes[i] for i in order])
    sizes = np.array([len(hashes[i]) for i in order])
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    hashed, checks = _rolled(words, window, GOLDEN), _rolled(mix(words), window, SECOND)
    place = np.flatnonzero(np.arange(len(hashed)) + window <= ends[doc[:len(hashed)]])
    by_hash = place[np.argsort(hashed[place])]
    hashed, checks = hashed[by_hash], (checks[by_hash] >> np.uint64(48)).astype(np.uint16)
    new = np.ones(len(by_hash), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (checks[1:] != checks[:-1])
    runs = np.flatnonzero(new)
    firsts = np.minimum.reduceat(by_hash, runs) if len(runs) else by_hash
    repeated = np.zeros(len(words), bool)
    repeated[by_hash] = True
    repeated[firsts] = False
    docs, starts = np.asarray(ids, np.int64)[order], (ends - sizes)

    def places(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return docs[doc[at]], (at - starts[doc[at]]).astype(np.uint32)

    hashed, checks, (in_doc, start) = hashed[runs], checks[runs], places(firsts)
    cuts = np.searchsorted(_part(hashed, parts), np.arange(parts + 1))
    blocks = [{"part": p, "n": int(z - a), "hashes": _squeezed(hashed[a:z], True), "checks": _squeezed(checks[a:z]),
               "docs": _squeezed(in_doc[a:z]), "starts": _squeezed(start[a:z])}
              for p, (a, z) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if z > a]
    return pa.RecordBatch.from_pylist(blocks + _removals(*places(np.flatnonzero(repeated)), parts), BLOCKS)


def _window_blocks(window: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, separator = byte_values(False), separators()
        ids, hashes, held = [], [], 0
        for batch in batches:
            words, cuts = word_hashes(*utf8(batch.column("text")), values, separator)
            for k, i in enumerate(batch.column("doc_id").to_pylist()):
                if cuts[k + 1] - cuts[k] < window:
                    continue
                ids.append(i)
                hashes.append(words[cuts[k]:cuts[k + 1]])
                held += len(hashes[-1])
                if held >= CHUNK_WORDS:
                    yield _chunk_blocks(ids, hashes, window, parts)
                    ids, hashes, held = [], [], 0
        if ids:
            yield _chunk_blocks(ids, hashes, window, parts)
    return run


def _later_places(parts: int):
    """Of one hash range: the places whose hash has an earlier place in another chunk, by range of documents."""
    def run(blocks: pa.Table) -> pa.Table:
        rows = blocks.to_pylist()
        out = [{c: r[c] for c in PLACES.names} for r in rows if r["hashes"] is None]
        full = [r for r in rows if r["hashes"] is not None]
        if len(full) > 1:
            hashes = np.concatenate([_restored(r["hashes"], r["n"], np.uint64, True) for r in full])
            order = np.argsort(hashes)
            same = np.diff(hashes[order]) == 0
            shared = np.zeros(len(hashes), bool)
            shared[order[1:][same]] = shared[order[:-1][same]] = True
            hashes = hashes[shared]
            del order, same
            checks, docs, starts = (np.concatenate([_restored(r[c], r["n"], kind) for r in full])[shared]
                                    for c, kind in (("checks", np.uint16), ("docs", np.int64), ("starts", np.uint32)))
            order = np.lexsort((starts, docs, checks, hashes))
            hashes, checks = hashes[order], checks[order]
            later = order[1:][(hashes[1:] == hashes[:-1]) & (checks[1:] == checks[:-1])]
            out += _removals(docs[later], starts[later], parts)
        return pa.Table.from_pylist(out, PLACES)
    return run


def _merged_intervals(window: int):
    def run(rows: pa.Table) -> pa.Table:
        parts = rows.to_pylist()
        doc = np.concatenate([_restored(r["docs"], r["n"], np.int64, True) for r in parts])
        start = np.concatenate([_restored(r["starts"], r["n"], np.uint32, True) for r in parts]).astype(np.int64)
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        opens = np.ones(len(start), bool)
        opens[1:] = (start[1:] > start[:-1] + window) | (doc[1:] != doc[:-1])
        closes = np.roll(opens, -1)
        ids, first = np.unique(doc[opens], return_index=True)
        offsets = pa.array(np.append(first, opens.sum()).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32)))
                 for x in (start[opens], start[closes] + window)]
        return pa.table([pa.array(ids), *lists], ["doc_id", "starts", "ends"])
    return run


def removal_intervals(docs: DataFrame, window: int = 20) -> DataFrame:
    """The word ranges to remove, ``starts`` and ``ends`` (exclusive), of each document that has any.

    A window is removed if the same words also start earlier: in a document of
    smaller ``doc_id``, or earlier in the same one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, -(-size // RANGE_BYTES))
    blocks = docs.mapInArrow(_window_blocks(window, parts),
                             "part int, n long, hashes binary, checks binary, docs binary, starts binary")
    later = blocks.groupBy("part").applyInArrow(_later_places(parts), "part int, n long, docs binary, starts binary")
    return later.groupBy("part").applyInArrow(_merged_intervals(window),
                                              "doc_id long, starts array<int>, ends array<int>")


def _without_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes = [], []
        for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends")), strict=True):
            words = (text or "").encode().split()
            sizes.append(len(words))
            for a, z in zip(reversed(starts or ()), reversed(ends or ()), strict=True):
                del words[a:z]
            sizes.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes[::2], pa.int64()),
                                          pa.array(sizes[1::2], pa.int64()), pa.array(kept, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each document without the passages of ``window`` or more words that start earlier in the corpus.

    Returns ``doc_id``, ``n_words`` (before), ``n_removed`` and ``text`` (the
    kept words, joined by one space). Words are separated by spaces and the
    control characters 9 to 13. Null and empty texts have no words and keep an
    empty text; a document shorter than the window is kept whole. Memory of a
    task grows with the longest document, not with how often a passage repeats.
    Windows count as equal if 80 bits of hashes are: about one false match is to
    be expected in 10 TB of text.
    """
    rows = documents_of(docs)
    return (rows.join(removal_intervals(rows, window), "doc_id", "left")
            .mapInArrow(_without_intervals, "doc_id long, n_words long, n_removed long, text string"))
