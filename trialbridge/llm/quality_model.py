"""A quality classifier: a factorisation machine over words and the shape of a text.

Every text is a set of features: its hashed words, and its shape (length, lines,
capitals, digits, symbols, repetition) in steps. Each feature has a weight and a
short vector; the products of all pairs of vectors are summed in linear time as
half of (square of the sum less sum of the squares).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge.llm.text import byte_values, documents_of, row_groups, separators, utf8, word_hashes

WORD_SLOTS, STEPS, FACTORS = 1 << 15, 12, 8
#: Text bytes handled at once.
GROUP_BYTES = 2 << 20


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, features: np.ndarray, values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; row i has the features from ``cuts[i]`` to ``cuts[i + 1]``."""
        vectors = self.vectors[features] * values[:, None]
        linear = np.add.reduceat(self.weights[features] * values, cuts[:-1])
        total = np.add.reduceat(vectors, cuts[:-1])
        squares = np.add.reduceat((vectors ** 2).sum(axis=1), cuts[:-1])
        raw = self.bias + linear + 0.5 * ((total ** 2).sum(axis=1) - squares)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30).astype(np.float64)))


def features_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values and the rows' cuts. Each row has every shape feature, so none is empty."""
    hashes, cuts = word_hashes(data, offsets, byte_values(True), separators())
    slot = (hashes >> np.uint64(40)).astype(np.int64) % WORD_SLOTS
    n_bytes, n_words = np.diff(offsets), np.diff(cuts)
    shares = []
    for low, high in ((65, 90), (48, 57), (33, 47), (58, 64), (91, 96), (123, 126), (10, 10), (128, 255)):
        total = np.concatenate([[0], np.cumsum((data >= low) & (data <= high))])
        shares.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(n_bytes, 1))
    # Equal words of a row are one feature.
    row = np.repeat(np.arange(len(n_words)), n_words)
    found, times = np.unique(row * WORD_SLOTS + slot, return_counts=True)
    row, slot = found // WORD_SLOTS, found % WORD_SLOTS
    distinct = np.bincount(row, minlength=len(n_words))
    shape = [np.log2(n_bytes + 1) / 20, np.log2(n_words + 1) / 16, n_bytes / np.maximum(n_words, 1) / 24,
             distinct / np.maximum(n_words, 1), *(np.sqrt(s) for s in shares)]
    steps = np.stack([WORD_SLOTS + k * STEPS + np.clip((s * STEPS).astype(np.int64), 0, STEPS - 1)
                      for k, s in enumerate(shape)], axis=1)
    sizes = distinct + len(shape)
    out_cuts = np.concatenate([[0], np.cumsum(sizes)])
    features, values = np.empty(out_cuts[-1], np.int32), np.empty(out_cuts[-1], np.float32)
    is_word = np.arange(out_cuts[-1]) - np.repeat(out_cuts[:-1], sizes) < np.repeat(distinct, sizes)
    features[is_word], features[~is_word] = slot, steps.ravel()
    values[is_word] = times / np.sqrt(n_words[row])
    values[~is_word] = 0.5
    return features, values, out_cuts


N_FEATURES = WORD_SLOTS + 12 * STEPS


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 5, rate: float = 0.05,
        decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Logistic loss, both labels with equal weight, adaptive steps over small groups of rows."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(N_FEATURES, np.float32),
                                 random.normal(0, 0.02, (N_FEATURES, FACTORS)).astype(np.float32))
    if not len(labels) or labels.min() == labels.max():
        model.bias = 0.0 if not len(labels) else 3.0 * (2 * float(labels[0]) - 1)
        model.vectors[:] = 0
        return model
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    seen_w, seen_v = np.full(N_FEATURES, 1e-6, np.float32), np.full((N_FEATURES, FACTORS), 1e-6, np.float32)
    for _ in range(rounds):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 64):
            pick = order[at:at + 64]
            f = np.concatenate([rows[i][0] for i in pick])
            x = np.concatenate([rows[i][1] for i in pick])
            sizes = np.array([len(rows[i][0]) for i in pick])
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            error = (model.score(f, x, cuts) - labels[pick]) * weight[pick] / len(pick)
            vectors = model.vectors[f] * x[:, None]
            total = np.repeat(np.add.reduceat(vectors, cuts[:-1]), sizes, axis=0)
            e = (np.repeat(error, sizes) * x).astype(np.float32)
            used, slot = np.unique(f, return_inverse=True)
            step_w = np.bincount(slot, e, len(used)) + decay * model.weights[used]
            pull = e[:, None] * (total - vectors)
            step_v = np.stack([np.bincount(slot, pull[:, k], len(used)) for k in range(FACTORS)], axis=1)
            step_v += decay * model.vectors[used]
            seen_w[used] += step_w ** 2
            seen_v[used] += step_v ** 2
            model.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            model.vectors[used] -= rate * step_v / np.sqrt(seen_v[used])
            model.bias -= rate * float(error.sum())
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 4000) -> FactorisationMachine:
    """A model from ``labels`` (``doc_id``, ``label`` 0 or 1; nulls are left out).

    At most ``most_rows`` labelled documents are used, chosen by a hash of their
    id, and each sends at most ``N_FEATURES`` features, however long it is.
    Without both labels the model gives every text one score.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int")).dropna()
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in row_groups(utf8(batch.column("text"))[1], GROUP_BYTES):
                part = batch.slice(a, z - a)
                f, x, cuts = features_of(*utf8(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array([f[i:j].tobytes() for i, j in zip(
                        cuts[:-1], cuts[1:], strict=True)]), pa.array([x[i:j].tobytes() for i, j in zip(
                            cuts[:-1], cuts[1:], strict=True)])], ["doc_id", "label", "f", "x"])

    rows = (documents_of(docs).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(run, "doc_id long, label int, f binary, x binary").collect())
    rows.sort(key=lambda r: r.doc_id)
    return fit([(np.frombuffer(r.f, np.int32), np.frombuffer(r.x, np.float32)) for r in rows],
               np.array([r.label for r in rows], np.float64))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; higher: label 1 is likelier) of every whole text, null and empty ones too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in row_groups(utf8(batch.column("text"))[1], GROUP_BYTES):
                part = batch.slice(a, z - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.score(*features_of(*utf8(part.column("text")))))],
                    ["doc_id", "score"])

    return documents_of(docs).mapInArrow(run, "doc_id long, score double")
