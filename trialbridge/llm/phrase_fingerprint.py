"""Fingerprints that are alike when two texts compress well together.

A text is parsed as a Lempel-Ziv compressor would: each phrase is the longest
known one plus one more word. The minimum hashes of the set of phrases are the
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge.llm.text import byte_values, documents_of, mix, utf8, word_hashes

#: Minimum hashes of a fingerprint; one byte is kept of each.
SAMPLES = 128
#: Longer words (or texts without spaces) are parsed character by character.
LONGEST_WORD = 40
#: Texts whose phrases are hashed together.
GROUP = 200


def phrases(text: str) -> set[str]:
    """The dictionary that a Lempel-Ziv parse of the words builds; '' for a text without words."""
    seen: set[str] = set()
    phrase = ""
    for word in text.split():
        for part in (word,) if len(word) <= LONGEST_WORD else word:
            phrase += part + " "
            if phrase not in seen:
                seen.add(phrase)
                phrase = ""
    return seen or {""}


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``SAMPLES`` bytes per text."""
    sets = [phrases(t) for t in texts]
    end_of_phrase = np.zeros(256, bool)
    end_of_phrase[0] = True
    data, offsets = utf8(pa.array(["\x01\x00".join(s).replace("\x00\x00", "\x00") + "\x01" for s in sets]))
    hashes, cuts = word_hashes(data, offsets, byte_values(False), end_of_phrase)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = mix(np.arange(1, 2 * SAMPLES + 1)).astype(np.uint32)
    out = np.empty((len(texts), SAMPLES), np.uint8)
    for k in range(SAMPLES):
        least = np.minimum.reduceat(hashes * (keys[2 * k] | np.uint32(1)) + keys[2 * k + 1], cuts[:-1])
        out[:, k] = least * np.uint32(0x9E3779B1) >> np.uint32(24)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases, row by row: equal bytes, less those equal by chance."""
    return np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) of every text; null counts as empty, and equal texts have equal fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            marks = [m.tobytes().hex() for at in range(0, len(texts), GROUP) for m in fingerprints(texts[at:at + GROUP])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.string())],
                                             ["doc_id", "fingerprint"])

    return documents_of(docs).mapInArrow(run, "doc_id long, fingerprint string")


def _dealt(bounds: list[int]):
    """Deals documents to ranges of ids that end with the ids in ``bounds``. The last id of a range comes first in
    descending order, so a copy of it also follows the range above (of the lowest range: the range of the largest)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            part = np.searchsorted(bounds, ids)
            heads = np.flatnonzero(np.asarray(bounds)[part] == ids)
            rows = batch.take(pa.array(heads))
            for b, p, copy in ((batch, part, False), (rows, (part[heads] + 1) % len(bounds), True)):
                yield pa.RecordBatch.from_arrays([pa.array(p, pa.int32()), pa.array([copy] * len(b), pa.bool_()),
                                                  b.column("doc_id"), b.column("text")],
                                                 ["part", "copy", "doc_id", "text"])
    return run


EDITED = ("doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: tuple | None = None
    for whole in batches:
        for at in range(0, len(whole), GROUP):
            batch = whole.slice(at, GROUP)
            part, copy, ids = (batch.column(c).to_pylist() for c in ("part", "copy", "doc_id"))
            texts = [t or "" for t in batch.column("text").to_pylist()]
            marks = fingerprints(texts)
            if held:
                part, copy, ids, texts = ([h, *x] for h, x in zip(held[:4], (part, copy, ids, texts), strict=True))
                marks = np.vstack([held[4], marks])
            held = part[-1], copy[-1], ids[-1], texts[-1], marks[-1:]
            own = [i for i in range(len(ids) - 1) if not copy[i]]
            if not own:
                continue
            edited = []
            for i in own:
                n = len(texts[i])
                edited.append(texts[i][:n - n // 3] + texts[i + 1][:n // 3])
            changed = fingerprints(edited)
            follower = [i + 1 for i in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
                 pa.array(edited, pa.string()), pa.array([marks[i].tobytes().hex() for i in own]),
                 pa.array([m.tobytes().hex() for m in changed]), pa.array(likeness(marks[own], changed)),
                 pa.array(likeness(marks[own], marks[follower]))],
                ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit and to another text.

    The edited text of a document replaces its last third by the start of the
    next document, by descending ``doc_id`` (after the last: the first). Ids are
    dealt to ranges, and each range also gets the one document that follows it,
    so neighbours meet in one pass. Returns one row per document; null counts as
    an empty text, whose fingerprint is only like that of another empty text.
    """
    rows = documents_of(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit((k + 1) / parts) for k in range(parts)])
    bounds = rows.agg(F.percentile_approx("doc_id", shares, 10000)).first()[0] or []
    top = rows.agg(F.max("doc_id")).first()[0]
    bounds = sorted({*bounds, top} - {None}) or [0]
    return (rows.mapInArrow(_dealt(bounds), "part int, copy boolean, doc_id long, text string")
            .repartition(len(bounds), "part").sortWithinPartitions("part", "copy", F.desc("doc_id"))
            .mapInArrow(_compared, EDITED))
