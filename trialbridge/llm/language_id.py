"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds one bit per language, so one lookup of a letter
n-gram returns every language that has it. A text's language is the one with
most n-grams, after removing the hits that a filter as full as that language's
gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialbridge.llm.text import documents_of, mix, saved

UNKNOWN = "und"
HASHES = 3
#: Characters handled at once.
GROUP_CHARS = 1 << 20


@dataclass
class LanguageFilters:
    languages: list[str]
    #: Per slot, a bit for each language; one row per 64 languages.
    slots: np.ndarray


def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(texts: list[str], letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of three characters around a letter, as one number each, and where each text's runs start.
    Case is ignored and all other characters count as one."""
    low = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(low).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(letter[codes], codes, 0).astype(np.uint64)
    keep = codes[1:-1] != 0
    runs = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    ends = np.cumsum([0, *map(len, low)])
    return runs[keep], np.concatenate([[0], np.cumsum(keep)])[np.clip(ends - 1, 0, len(keep))]


def text_groups(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``GROUP_CHARS`` characters, with the index of the first."""
    at, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= GROUP_CHARS or i == len(texts) - 1:
            yield at, [x or "" for x in texts[at:i + 1]]
            at, size = i + 1, 0


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` over all rows of (``text``, ``lang``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = letters()
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                for _, group in text_groups([texts[i] for i in np.flatnonzero(langs == lang)]):
                    found, n = np.unique(grams(group, letter)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()),
                                                      pa.array(found.astype(np.int64)), pa.array(n)],
                                                     ["lang", "gram", "n"])

    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    return rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame, rarest: float = 1e-6, share: float = 0.3) -> LanguageFilters:
    """Filters from all rows of (``text``, ``lang``); rows with a null are left out.

    A language's filter holds the n-grams that it uses at least ``share`` times as often as any other language does:
    words quoted from other languages would else fill every filter as the corpus grows. An n-gram also has to make up
    at least ``rarest`` of the language's, so a language has at most ``1 / rarest``; the filter's size follows from
    their number.
    """
    counts = saved(gram_counts(labelled))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate"))
    typical = (rates.withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
               .where((F.col("rate") >= share * F.col("top")) & (F.col("rate") >= rarest)))
    rows = typical.groupBy("lang").agg(F.collect_list("gram").alias("grams")).orderBy("lang").collect()
    size = 1 << max(10, int(16 * max([1, *(len(r.grams) for r in rows)])).bit_length())
    slots = np.zeros((max(1, -(-len(rows) // 64)), size), np.uint64)
    for i, row in enumerate(rows):
        for at in places(np.array(row.grams, np.int64).astype(np.uint64), size):
            slots[i // 64, at] |= np.uint64(1 << i % 64)
    return LanguageFilters([r.lang for r in rows], slots)


def places(keys: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each n-gram: separate bits of one hash."""
    hashed = mix(keys)
    return [(hashed >> np.uint64(21 * k)).astype(np.int64) & (size - 1) for k in range(HASHES)]


def language_counts(texts: list[str], filters: LanguageFilters, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text its number of n-grams, and how many each language has, without the expected false hits."""
    keys, cuts = grams(texts, letter)
    n = np.diff(cuts)
    at = places(keys, filters.slots.shape[1])
    out = np.zeros((len(texts), len(filters.languages)))
    for block, slots in enumerate(filters.slots):
        mask = slots[at[0]]
        for other in at[1:]:
            mask &= slots[other]
        for i in range(64 * block, min(len(filters.languages), 64 * block + 64)):
            bit = np.uint64(i % 64)
            hits = np.concatenate([[0], np.cumsum((mask >> bit & np.uint64(1)).astype(np.int32))])
            chance = float((slots >> bit & np.uint64(1)).mean()) ** HASHES
            out[:, i] = np.maximum(0, (hits[cuts[1:]] - hits[cuts[:-1]] - n * chance) / max(1 - chance, 1e-9))
    return n, out


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of all languages' n-grams, 0 to 1).

    ``und`` with score 0 stands for a null text and one without letters. Texts
    are read whole. If two languages tie, the first by name is given.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter, names = letters(), np.array([*filters.languages, UNKNOWN], object)
        for batch in batches:
            for at, texts in text_groups(batch.column("text").to_pylist()):
                n, hits = language_counts(texts, filters, letter)
                hits = np.hstack([hits, np.zeros((len(texts), 1))])
                best = np.where(n > 0, hits[:, :-1].argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
                score = hits[np.arange(len(texts)), best] / np.maximum(hits.sum(axis=1), 1e-9)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)),
                                                  pa.array(names[best], pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return documents_of(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")
