"""Byte-level BPE over a corpus, encoding passages that documents share only once per task.

A text is cut where a rolling hash of its last bytes says so, hence shared
passages give equal chunks wherever they stand. Each distinct chunk is encoded
once. A cut may fall inside a word, so each join is re-encoded between the
nearest places around it where both chunks' tokens and the tokenizer's word
split agree.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trialbridge.llm.text import GOLDEN, byte_values, documents_of, utf8

#: Bytes that decide on a cut, and one cut in so many places.
WINDOW, CHUNK = 16, 1024
#: Bytes of chunks whose tokens a task remembers.
REMEMBERED = 24 << 20
#: Characters that are encoded at once with tiktoken, which overflows its stack on about a million spaces.
LONGEST = 1 << 18
#: How byte-level BPE tokenizers split a text into words before merging.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default byte_bpe_50k.json in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_bytes(spec: str) -> list[bytes]:
    """The bytes of every token id. Byte-level vocabularies write the 188 printable
    bytes as themselves and the others as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    parsed = json.loads(spec)
    vocab = {i: bytes(byte[c] for c in t if c in byte) for t, i in parsed["model"]["vocab"].items()}
    vocab |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    return [vocab.get(i, b"") for i in range(max(vocab) + 1)]


class ChunkEncoder:
    """Encodes with tiktoken, whose merge ranks are the token ids of the tokenizer file; very long pieces
    with the tokenizers library, which is slower and gives the same ids."""

    def __init__(self, spec: str):
        import tiktoken

        parsed, table = json.loads(spec), token_bytes(spec)
        merges = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        merged = [parsed["model"]["vocab"][a + b] for a, b in merges]
        if merged != sorted(merged):
            raise ValueError("the token ids don't follow the order of the merges")
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.coder = tiktoken.Encoding("corpus", pat_str=WORD_SPLIT, special_tokens={}, mergeable_ranks={
            b: i for i, b in enumerate(table) if b and i not in self.special.values()})
        self.spec, self.library = spec, None
        self.sizes = np.array([len(b) for b in table], np.int64)
        self.known: dict[bytes, np.ndarray] = {}
        self.held = 0
        self.values = byte_values(False)

    def _ids(self, text: str) -> list[int]:
        if len(text) <= LONGEST:
            return self.coder.encode_ordinary(text)
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.spec)
        return self.library.encode(text, add_special_tokens=False).ids

    def _encode(self, pieces: list[bytes]) -> None:
        for piece in pieces:
            if piece not in self.known:
                self.known[piece] = np.array(self._ids(piece.decode()), np.int32)
                self.held += len(piece)

    def _with_special(self, text: str) -> np.ndarray:
        """A text that spells out special tokens: they are single tokens, and the parts between stand alone."""
        return np.array([i for part in self.special_split.split(text)
                         for i in ([self.special[part]] if part in self.special else self._ids(part))],
                        np.int32)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Places where chunks end: decided by the ``WINDOW`` bytes before, never inside a character."""
        if len(data) <= WINDOW + 1:
            return np.zeros(0, np.int64)
        sums = np.cumsum(self.values[data], dtype=np.uint64)
        rolled = (sums[WINDOW:] - sums[:-WINDOW]) * np.uint64(GOLDEN) >> np.uint64(32)
        return np.flatnonzero((rolled < (1 << 32) // CHUNK)[:-1] & (data[WINDOW + 1:] & 0xC0 != 0x80)) + WINDOW + 1

    def encode(self, texts: list[bytes], data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Token ids of each text, equal to encoding it whole."""
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        # A space or line feed after a visible ASCII character always starts a new word of the tokenizer.
        seam = np.flatnonzero((data[1:] == 32) | (data[1:] == 10)) + 1
        seam = seam[(data[seam - 1] > 32) & (data[seam - 1] < 127)]
        cut = self.cuts(data)
        plans, pieces, special = [], [], [s.encode() for s in self.special]
        for text, a, z in zip(texts, offsets[:-1], offsets[1:], strict=True):
            if any(s in text for s in special):
                plans.append(None)
                continue
            own = cut[np.searchsorted(cut, a, "right"):np.searchsorted(cut, z)] - a
            seams = seam[np.searchsorted(seam, a, "right"):np.searchsorted(seam, z)] - a
            edges = [0, *own.tolist(), len(text)]
            chunks = [text[i:j] for i, j in zip(edges, edges[1:], strict=False)]
            repairs: list[list[int]] = []
            at = np.searchsorted(seams, own)
            for i in at.tolist():
                lo, hi = int(seams[i - 1]) if i else 0, int(seams[i]) if i < len(seams) else len(text)
                if repairs and lo < repairs[-1][1]:
                    repairs[-1][1] = max(hi, repairs[-1][1])
                else:
                    repairs.append([lo, hi])
            plans.append((edges, chunks, repairs))
            pieces += chunks
            pieces += [text[i:j] for i, j in repairs]
        self._encode(pieces)
        out = []
        for text, plan in zip(texts, plans, strict=True):
            if plan is None:
                out.append(self._with_special(text.decode()))
            else:
                out.append(self._joined(text, *plan))
        return out

    def _joined(self, text: bytes, edges: list[int], chunks: list[bytes], repairs: list[list[int]]) -> np.ndarray:
        if len(chunks) == 1:
            return self.known[chunks[0]]
        ids = np.concatenate([self.known[c] for c in chunks])
        ends = np.cumsum(self.sizes[ids])
        out, at = [], 0
        for lo, hi in repairs:
            first, last = np.searchsorted(ends, lo, "right"), np.searchsorted(ends, hi, "right")
            while (first and ends[first - 1] != lo) or (last and ends[last - 1] != hi):  # the sides don't agree yet
                lo, hi = max(0, lo - 1), min(len(text), hi + 1)
                first, last = np.searchsorted(ends, lo, "right"), np.searchsorted(ends, hi, "right")
            out += [ids[at:first], self.known[text[lo:hi]]]
            at = last
        return np.concatenate([*out, ids[at:]])


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32)))


def encode_documents(docs: DataFrame, spec: str, group_rows: int = 256) -> DataFrame:
    """``doc_id`` and ``ids``: the tokens of each whole text, as the tokenizer file ``spec`` gives them if no
    special tokens are added (those that a text spells out count). Null and empty texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(spec)
        for batch in batches:
            for at in range(0, len(batch), group_rows):
                part = batch.slice(at, group_rows)
                data, offsets = utf8(part.column("text"))
                texts = [data[a:z].tobytes() for a, z in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(encoder.encode(texts, data, offsets))],
                                                 ["doc_id", "ids"])

    return documents_of(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: the tokens turned back into text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(spec)
        for batch in batches:
            texts = [b"".join([table[i] for i in ids or ()]).decode("utf-8", "replace")
                     for ids in (x.as_py() if x is not None else () for x in batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
