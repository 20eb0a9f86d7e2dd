"""Groups of near-duplicate documents: MinHash bands find candidates, odd sketches judge them, full sets confirm.

Documents with equal shingle sets count as one from the start. In each band
bucket all documents are first compared with one of them, which joins most
groups in a single step. What is still apart within a bucket is then compared in
blocks by odd sketches: bitmaps that hold the parity of the MinHash samples, so
that the bits of their XOR count the samples in which two sets differ. Pairs that
the sketches leave open are settled on their texts in the same block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge.llm.text import (GOLDEN, byte_values, documents_of, mix, row_groups, saved, separators, utf8,
                                  word_hashes)
from trialbridge.operators.directory import connected_components

#: A pair with similarity 0.8 shares no band with a probability of (1 - 0.8 ** 5) ** 40, about one in ten million.
BANDS, BAND_ROWS = 40, 5
#: One-permutation MinHash samples per sketch, and bits of a sketch.
SAMPLES, SKETCH_BITS = 4096, 4096
#: Sketch estimates so many standard errors below the threshold are still confirmed on the texts.
ERRORS = 5
#: Bytes of sketches and texts in one block of a bucket; a task compares two blocks at once.
BLOCK_BYTES = 4 << 20
GROUP_BYTES = 2 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, and the rows' cuts among them."""
    words, cuts = word_hashes(data, offsets, byte_values(True), separators())
    rolled = np.zeros(len(words), np.uint64)
    for k in range(min(shingle, len(words))):
        rolled[:len(words) - k] = rolled[:len(words) - k] * np.uint64(GOLDEN) + words[k:]
    rolled = mix(rolled)
    sets = []
    for a, z in zip(cuts[:-1], cuts[1:], strict=True):
        if z - a >= shingle:
            own = np.sort(rolled[a:z - shingle + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif z > a:
            whole = 1
            for w in words[a:z].tolist():
                whole = (whole * GOLDEN + w + 1) % (1 << 64)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(words[:0])
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate([*sets, words[:0]]), np.concatenate([[0], np.cumsum(sizes)])


def odd_sketches(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One row of ``SKETCH_BITS`` bits per set: the parity of its samples (the least hash of each range)."""
    row = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    place = row * SAMPLES + (hashes >> np.uint64(52)).astype(np.int64)
    least = np.concatenate([np.ones(min(1, len(place)), bool), place[1:] != place[:-1]])
    bit = (mix(hashes[least]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(row[least] * SKETCH_BITS + bit, minlength=(len(cuts) - 1) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def samples(size: np.ndarray) -> np.ndarray:
    """Expected number of samples of a set."""
    return SAMPLES * -np.expm1(-size / SAMPLES)


def margin(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """``ERRORS`` standard errors of an estimate near 0.8: from the shingles that are
    no samples, and from samples that meet in one bit of a sketch."""
    union = np.maximum((size_a + size_b) / 1.8, 1)
    taken = samples(union)
    return ERRORS * np.sqrt(0.16 * (1 - taken / union) / taken + 0.08 / SKETCH_BITS * (1 + taken / SAMPLES)
                            + 1 / taken ** 2)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets from the XOR of their sketches and their sizes."""
    differing = np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(axis=-1, dtype=np.float64)
    differing = -SKETCH_BITS / 2 * np.log1p(-np.minimum(2 * differing / SKETCH_BITS, 0.999))

    common = (samples(size_a) + samples(size_b) - differing) / 2
    return common / samples((size_a + size_b) / 1.8)


def _features(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1)).astype(np.uint32).reshape(-1, 2)
        for whole in batches:
            for a, z in row_groups(utf8(whole.column("text"))[1], GROUP_BYTES):
                batch = whole.slice(a, z - a)
                hashes, cuts = shingle_sets(*utf8(batch.column("text")), shingle)
                sizes = np.diff(cuts)
                filled = np.flatnonzero(sizes)
                bands = np.zeros((len(sizes), BANDS), np.uint64)
                if len(filled):
                    short = (hashes >> np.uint64(16)).astype(np.uint32)
                    for k, (times, plus) in enumerate(keys):
                        least = np.minimum.reduceat(short * (times | np.uint32(1)) + plus, cuts[:-1][filled])
                        bands[filled, k // BAND_ROWS] = bands[filled, k // BAND_ROWS] * np.uint64(GOLDEN) + least + np.uint64(k)
                total = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
                other = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
                flat = pa.array(mix(bands.ravel()).view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(sizes), pa.array((total[cuts[1:]] - total[cuts[:-1]]).view(np.int64)),
                    pa.array((other[cuts[1:]] - other[cuts[:-1]]).view(np.int64)),
                    pa.array([s.tobytes() for s in odd_sketches(hashes, cuts)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), flat)],
                    ["doc_id", "n_shingles", "set1", "set2", "sketch", "bands"])
    return run


FEATURES = "doc_id long, n_shingles long, set1 long, set2 long, sketch binary, bands array<long>"


def sketch_estimate(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``estimate``, the highest likely similarity, for pairs of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1)
                      for c in ("sketch_a", "sketch_b")]
            size = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"),
                                              pa.array(estimated_similarity(*sketch, *size) + margin(*size))],
                                             ["a", "b", "estimate"])

    for c in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}"),
                                       F.col("n_shingles").alias(f"n_{c}")), c)
    return pairs.mapInArrow(run, "a long, b long, estimate double")


def overlapping(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets have 100 * intersection >= percent * union."""
    both = np.concatenate([x, y])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                (ha, ca), (hb, cb) = (shingle_sets(*utf8(batch.column(c)), shingle) for c in ("text_a", "text_b"))
                linked = [overlapping(ha[ca[i]:ca[i + 1]], hb[cb[i]:cb[i + 1]], percent) for i in range(len(batch))]
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for c in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")), c)
    return pairs.mapInArrow(run, "a long, b long")


def _links_in_block(shingle: int, percent: int):
    """Links between different groups within one block of a bucket, no more than join them."""
    def run(table: pa.Table) -> pa.Table:
        ids, group, size = (table.column(c).to_numpy() for c in ("doc_id", "label", "n_shingles"))
        outside, query, target = (table.column(c).to_numpy(zero_copy_only=False) for c in ("outside", "query", "target"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        bucket = table.column("bucket")[0].as_py()
        shared = [frozenset(s) for s in table.column("shared").to_pylist()]
        texts, target = table.column("text"), np.flatnonzero(target)
        joined, sets = {g: g for g in set(group.tolist())}, {}

        def head(g: int) -> int:
            while joined[g] != g:
                joined[g] = g = joined[joined[g]]
            return g

        def set_of(row: int) -> np.ndarray:
            if row not in sets:
                sets[row] = shingle_sets(*utf8(pa.array([texts[row].as_py()])), shingle)[0]
            return sets[row]

        found: list[tuple[int, int]] = []
        for q in np.flatnonzero(query):
            # Two members outside the main group meet twice; the smaller id asks.
            other = target[(group[target] != group[q]) & (~outside[target] | (ids[target] > ids[q]))]
            other = other[100 * np.minimum(size[other], size[q]) >= percent * np.maximum(size[other], size[q])]
            near = estimated_similarity(sketch[other], sketch[q][None, :], size[other], size[q])
            near += margin(size[other], size[q])
            likely = near >= percent / 100
            for t in other[likely][np.argsort(-near[likely], kind="stable")]:
                # The first bucket that both are in judges a pair.
                if (head(group[q]) != head(group[t]) and min(shared[q] & shared[t]) == bucket
                        and overlapping(set_of(q), set_of(t), percent)):
                    joined[head(group[q])] = head(group[t])
                    found.append((group[q], group[t]))
        return pa.table([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose word shingles overlap by ``percent`` or more (Jaccard).

    Returns ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id`` (the
    smallest id in the group). Words are separated by spaces and the controls 9
    to 13; A-Z count as a-z. A text of fewer than ``shingle`` words is one shingle;
    null texts and texts without words stand alone. The bands are made for 80 %
    and more; a lower ``percent`` would lose links and is an error.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent must be from 80 to 100, not {percent}")
    rows = documents_of(docs)
    features = saved(rows.mapInArrow(_features(shingle), FEATURES))
    same_set = features.where("n_shingles > 0").groupBy("set1", "set2", "n_shingles").agg(
        F.min_by(F.struct("doc_id", "sketch", "bands"), "doc_id").alias("first"))
    sets = saved(same_set.select("first.*", "n_shingles", "set1", "set2"))
    members = sets.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"),
                                             F.bit_xor(F.xxhash64("doc_id")).alias("who"),
                                             F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("any"))
               .where("n > 1"))
    # Buckets of other bands often have the same members; one of them is enough.
    buckets = buckets.groupBy("n", "who", "least").agg(F.min(F.struct("bucket", "any")).alias("one")).select(
        "one.*", "least")
    # Everything below needs only members of shared buckets.
    members = saved(members.join(buckets, "bucket"))
    texts = saved(rows.join(members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi"))
    pairs = (members.select("doc_id", F.explode(F.array_distinct(F.array("least", "any"))).alias("other"))
             .where("doc_id != other").select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
             .distinct())
    likely = sketch_estimate(pairs, sets).where(F.col("estimate") >= percent / 100)
    # One link joins a document to a group, so two candidates each are enough here; the blocks below do the rest.
    best = likely.groupBy("b").agg(F.max_by("a", "estimate").alias("a"))
    best = best.unionByName(likely.groupBy("a").agg(F.max_by("b", "estimate").alias("b"))).select("a", "b").distinct()
    labels = _labels(saved(confirmed(best, texts, shingle, percent)))
    grouped = members.select("doc_id", "bucket").join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "bucket", F.coalesce("label", "doc_id").alias("label"))
    across = _labels(saved(_links_across_groups(saved(grouped), sets, texts, shingle, percent)))
    groups = (sets.join(labels, F.col("doc_id") == F.col("node"), "left")
              .select("set1", "set2", "n_shingles", F.coalesce("label", "doc_id").alias("group"))
              .join(across, F.col("group") == F.col("node"), "left")
              .select("set1", "set2", "n_shingles", F.coalesce("label", "group").alias("component_id")))
    return features.join(groups, ["set1", "set2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that it is connected with."""
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    return connected_components(links.sparkSession, nodes, links)


def _links_across_groups(grouped: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the labels of groups that share a bucket.

    The members outside a bucket's largest group are the queries; they meet all
    members, block by block, so that no task holds more than two blocks.
    """
    contents = texts.join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
    sized = grouped.join(texts.select("doc_id", (F.octet_length("text") + SKETCH_BITS // 8).alias("bytes")), "doc_id")
    per_group = sized.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    main = F.max_by(F.struct("label", "bytes"), F.struct("n", "label"))
    mixed = (per_group.groupBy("bucket").agg(main.alias("main"), F.sum("bytes").alias("bytes"), F.count("*").alias("groups"))
             .where("groups > 1")
             .select("bucket", F.col("main.label").alias("main"), F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("targets"),
                     F.ceil((F.col("bytes") - F.col("main.bytes")) / BLOCK_BYTES).cast("int").alias("queries")))
    # A document's buckets, 40 at most, are gathered first, so that its text is joined once.
    rows = (grouped.join(mixed, "bucket").groupBy("doc_id", "label")
            .agg(F.collect_list(F.struct("bucket", "main", "targets", "queries")).alias("buckets"))
            .join(contents, "doc_id"))
    rows = rows.withColumn("shared", F.col("buckets.bucket")).withColumn("at", F.explode("buckets")).select(
        "doc_id", "label", "n_shingles", "sketch", "text", "shared", "at.*", (F.col("label") != F.col("at.main")).alias("outside"))
    place = F.xxhash64("doc_id")
    own_target, own_query = F.pmod(place, "targets").cast("int"), F.pmod(place, "queries").cast("int")
    as_target = F.transform(F.sequence(F.lit(0), F.col("queries") - 1), lambda q: F.struct(
        q.alias("q"), own_target.alias("t")))
    as_query = F.transform(F.sequence(F.lit(0), F.col("targets") - 1), lambda t: F.struct(
        own_query.alias("q"), t.alias("t")))
    cells = F.when(F.col("outside"), F.array_union(as_target, as_query)).otherwise(as_target)
    dealt = rows.select("*", own_target.alias("own_t"), own_query.alias("own_q"), F.explode(cells).alias("cell"))
    dealt = dealt.select("bucket", "cell.q", "cell.t", "doc_id", "label", "n_shingles", "sketch", "text", "shared", "outside",
                         (F.col("outside") & (F.col("cell.q") == F.col("own_q"))).alias("query"),
                         (F.col("cell.t") == F.col("own_t")).alias("target"))
    return dealt.groupBy("bucket", "q", "t").applyInArrow(_links_in_block(shingle, percent), "a long, b long")
