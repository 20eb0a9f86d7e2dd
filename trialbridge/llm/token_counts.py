"""How many BPE tokens a text has, without producing them.

A word starts as one symbol per byte. A heap holds the mergeable neighbours,
lowest rank first, and a linked list the symbols that are left; each merge taken
from the heap makes the word one token shorter. So the count is the number of
bytes less the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trialbridge.llm.bpe_codec import token_bytes
from trialbridge.llm.text import documents_of, utf8

#: Characters looked at in one go, and the bytes of word counts that a task remembers.
PART, REMEMBERED = 1 << 20, 96 << 20
#: Unicode white space, as a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the visible characters after it. Such stretches never share a word of the tokenizer.
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SEAM = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
#: How byte-level BPE splits a text into words, given its letters, its digits and the visible rest.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{other}+|\s+(?!\S)|\s+"
#: A heap entry holds a rank and, in its lowest bits, a position.
POSITION_BITS = 40
POSITION = (1 << POSITION_BITS) - 1


def newer_letters(spec: str) -> str:
    """Letters and digits that the tokenizer's own Unicode tables do not know yet, hence splits as signs.

    Found by asking it: a letter stays in one word with the letter before it.
    Returned as the ranges of a character class.
    """
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
    every = "".join(map(chr, (*range(0x80, 0xD800), *range(0xE000, 0x110000))))
    found = []
    for kind, known in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        chars = regex.findall(kind, every)
        asked = "".join(f" {known}{c}" for c in chars)
        found += [ord(chars[a // 3]) for _, (a, z) in split(asked) if z - a == 2]
    ranges: list[list[int]] = []
    for c in sorted(found):
        if ranges and ranges[-1][1] == c - 1:
            ranges[-1][1] = c
        else:
            ranges.append([c, c])
    return "".join(rf"\U{a:08x}-\U{z:08x}" for a, z in ranges)


class TokenCounter(dict):
    """The number of tokens of each stretch of text, counted when it is first asked for."""

    def __init__(self, spec: str, newer: str):
        parsed = json.loads(spec)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        single = {b: i for i, b in enumerate(token_bytes(spec)) if len(b) == 1}
        self.symbols = [single[bytes([b])] for b in range(256)]
        special = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.plain = regex.compile(WORDS.format(letter=r"\p{L}", digit=r"\p{N}", other=r"[^\s\p{L}\p{N}]"))
        self.newer = re.compile(f"[{newer}]") if newer else None
        self.exact = regex.compile("(?V1)" + WORDS.format(
            letter=rf"[\p{{L}}--[{newer}]]", digit=rf"[\p{{N}}--[{newer}]]",
            other=rf"(?:[^\s\p{{L}}\p{{N}}]|[{newer}])")) if newer else self.plain
        self.held = 0

    def _merged(self, word: str) -> int:
        """Merges the word's lowest-ranked neighbours until none can be merged."""
        rank_of, merged = self.ranks.get, self.merged
        symbols = [*map(self.symbols.__getitem__, word.encode())]
        left = end = len(symbols)
        heap = [(rank << POSITION_BITS) + i for i, rank in enumerate(map(rank_of, pairwise(symbols))) if rank is not None]
        heapify(heap)
        symbols.append(-1)
        after, before = [*range(1, end + 1)], [*range(-1, end)]
        while heap:
            entry = heappop(heap)
            rank, i = entry >> POSITION_BITS, entry & POSITION
            j = after[i]
            if rank_of((symbols[i], symbols[j])) != rank:  # one of the two has merged since
                continue
            left -= 1
            new = symbols[i] = merged[rank]
            symbols[j] = -1
            j = after[i] = after[j]
            before[j] = i
            rank = rank_of((new, symbols[j]))
            if rank is not None:
                heappush(heap, (rank << POSITION_BITS) + i)
            h = before[i]
            rank = rank_of((symbols[h], new))
            if rank is not None:
                heappush(heap, (rank << POSITION_BITS) + h)
        return left

    def __missing__(self, stretch: str) -> int:
        known = stretch.isascii() or not self.newer or not self.newer.search(stretch)
        words = (self.plain if known else self.exact).findall(stretch)
        tokens = self._merged(stretch) if len(words) == 1 else sum(map(self.__getitem__, words))
        self.held += 128 + len(stretch)
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        self[stretch] = tokens
        return tokens

    def _ordinary(self, text: str) -> int:
        count, at = 0, 0
        while at < len(text):
            seam = SEAM.search(text, at + PART)
            to = seam.start() if seam else len(text)
            count += sum(map(self.__getitem__, STRETCH.findall(text, at, to)))
            at = to
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token that it spells out counts as one."""
        count, at = 0, 0
        for found in self.special.finditer(text) if self.special else ():
            count += self._ordinary(text[at:found.start()]) + 1
            at = found.end()
        return count + self._ordinary(text[at:] if at else text)


def count_tokens(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens``: the length of each whole text in UTF-8 and in tokens.

    ``spec`` is the content of a byte-level BPE tokenizer file. Nothing is added
    at the ends of a text. Null and empty texts have no tokens. A task's memory
    grows with its longest word (about 150 bytes for each of its bytes), not with
    the length of the texts.
    """
    split = json.loads(spec)
    if (split["pre_tokenizer"] or {}).get("type") != "ByteLevel" or split["pre_tokenizer"]["add_prefix_space"] \
            or split["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in split["added_tokens"]):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
    newer = newer_letters(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec, newer)
        for batch in batches:
            sizes = np.diff(utf8(batch.column("text"))[1])
            counts = [counter.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return documents_of(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
