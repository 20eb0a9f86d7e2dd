"""Finding secrets: known token shapes, and passwords judged by how hard they are to guess."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge.llm.text import documents_of, saved

#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "password")

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words before a value that mark it as a credential, also inside names such as DB_PASSWORD. "token is" and "api key is"
#: are common in prose, so a value after them needs a digit. A value ends before the next field of a query or cookie.
CONTEXT = re.compile(r"""(?ai:(?:(?:password|passwd|passphrase|passcode|secret|(?<![a-z0-9])(?:pass|pwd|pw|credentials?|login))"""
                     r"""["']?\x20*(?::|=|->|\bis\b)"""
                     r"""|(?:token|api[_\x20-]?key)["']?\x20*(?::|=|->|\bis\b(?=\x20*["']?[^\s"'<>]*[0-9])))"""
                     r"""\x20*["']?)((?:(?![&;][\w.-]+=)[^\s"'<>]){8,})""")
CONTEXT_HINTS = ("pass", "pwd", "pw", "credential", "login", "secret", "token", "api")
#: Characters after a value that belong to the sentence or code around it.
CLOSING = ".,;:)]}"

#: Words common in passwords, most common first.
COMMON = ("password pass admin welcome letmein login master hello qwerty monkey dragon sunshine princess football "
          "baseball shadow superman michael jordan summer winter spring autumn secret love test guest user root "
          "changeme default system server access company office home house world star money happy freedom flower "
          "computer internet london paris berlin january february march april june july august september october "
          "november december monday friday sunday black white green blue orange purple silver gold cookie pepper "
          "ginger tiger lion eagle hunter ranger soccer hockey batman matrix magic angel lucky charlie thomas george "
          "robert daniel andrew jessica ashley michelle nicole the and you for trust").split()
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
DATES = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:(?:19|20)\d\d|\d\d)")
#: Bits to start a piece, to give a walk's first key and length, to turn on the keyboard, and to give a repeat's length.
PIECE, KEY, TURN, LENGTH = 1.0, 8.6, 2.6, 4.0
SPOTS = {c: (r, i) for r, row in enumerate(KEY_ROWS) for i, c in enumerate(row)}
COMMON_BITS = {w: log2(i + 2) for i, w in enumerate(COMMON)}
#: What separates the words that are learned. A word after a colon, an equals sign, an arrow or "is" may itself be a
#: credential and is passed over.
BETWEEN_WORDS = r"""(?:[:=]|->|\bis\b)\s*\S*|[\s.,;!?()"']+"""


def learn_words(docs: DataFrame, share: float = 1e-5) -> dict[str, float]:
    """The bits needed to guess each common word: log2 of one over its share of all words of the documents.

    Words rarer than ``share`` are left out, so there are at most ``1 / share``, however large the corpus is.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), BETWEEN_WORDS)).alias("word")).where(
        F.col("word").rlike(r"^\p{L}{3,}$"))
    counts = saved(words.groupBy("word").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    learned = {r.word: log2(total / r.n) for r in counts.where(F.col("n") >= share * total).collect()}
    return learned | {w: min(bits, learned.get(w, bits)) for w, bits in COMMON_BITS.items()}


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The way from one key to a neighbouring one."""
    if a == b or a not in SPOTS or b not in SPOTS:
        return None
    (r, i), (s, j) = SPOTS[a], SPOTS[b]
    return (s - r, j - i) if abs(r - s) <= 1 and abs(i - j) <= 1 else None


def guess_bits(value: str, words: dict[str, float] = COMMON_BITS, sizes: list[int] | None = None) -> float:
    """log2 of the guesses an informed attacker needs: the cheapest split of the
    value into known words, dates, repeats, keyboard walks and random characters.

    ``sizes`` are the lengths of the words. The work grows in proportion to the value's length: walks and repeats stay
    open from one character to the next. A repeat copies from the last place of the same three characters.
    """
    low, n = value.lower(), len(value)
    if len(low) != n:
        low = value
    sizes = sizes or sorted({*map(len, words)})
    best = [0.0] + [float("inf")] * n
    walk = copy = float("inf")
    way = back = None
    seen: dict[str, int] = {}
    for i, c in enumerate(value):
        here = best[i]
        if c.isalpha():
            for size in sizes:
                bits = words.get(low[i:i + size]) if i + size <= n else None
                if bits is not None:
                    best[i + size] = min(best[i + size], here + PIECE + bits + (value[i:i + size] != low[i:i + size]))
        elif c.isdigit() and (m := DATES.match(value, i)):
            best[m.end()] = min(best[m.end()], here + PIECE + (7 if m.end() - i == 4 else 15.5))
        step = _step(low[i - 1], low[i]) if i else None
        walk = min(walk + TURN * (step != way), best[i - 1] + PIECE + KEY + TURN) if step else float("inf")
        way = step
        source, following = back, value[i:i + 3]
        if len(following) == 3 and following in seen:
            source = i - seen[following]
        elif not back or value[i - back] != c:
            source = None
        seen[following] = i
        copy = (min(copy + (source != back) * log2(source + 1), here + PIECE + LENGTH + log2(source)) if source
                else float("inf"))
        back = source
        single = 3.33 if c.isdigit() else 4.71 if c.islower() else 5.2 if c.isupper() else 6
        best[i + 1] = min(best[i + 1], here + single, walk, copy)
    return best[n]


def secret_spans(text: str, min_bits: float, words: dict[str, float] = COMMON_BITS,
                 sizes: list[int] | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind."""
    found: list[tuple[str, int, int]] = []
    low = text.lower()
    if any(h in low for h in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(h in low for h in CONTEXT_HINTS):
        base = sorted((s, e) for _, s, e in found)
        reach = list(accumulate((e for _, e in base), max))
        for m in CONTEXT.finditer(text):
            a, z = m.span(1)
            core = a + len(m[1].rstrip(CLOSING))
            before = bisect_right(base, (a, len(text)))
            if not (before and core <= reach[before - 1]) and guess_bits(m[1], words, sizes) >= min_bits:
                found.append(("password", a, z))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, min_bits: float = 36.0) -> DataFrame:
    """``doc_id`` and ``spans``: the secrets of each document as (kind, start, end), in code points.

    ``assign``, ``access`` and ``hex`` are fixed shapes. ``password`` adds values
    in a credential context that need at least 2 ** ``min_bits`` guesses and that
    no other span covers whole; how common words are is learned from the documents. Null and empty texts have no spans.
    """
    rows = documents_of(docs)
    words = learn_words(rows)
    sizes = sorted({*map(len, words)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t or "", min_bits, words, sizes)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def count_of(kind: str) -> F.Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
