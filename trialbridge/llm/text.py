"""Shared helpers: one row per document, and word hashes computed on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge.session import work_dir

GOLDEN = 0x9E3779B97F4A7C15
WORD_BLOCK = 1 << 20


def documents_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` (long) and ``text`` of each document, one row per id.

    Looks at the ids first, so that the texts are only grouped if an id repeats.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where(F.col("doc_id").isNotNull())
    if rows.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return rows
    return rows.groupBy("doc_id").agg(F.min("text").alias("text"))


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the cluster's shared folder and read back, for results that are used again."""
    path = work_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word (one to one)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def byte_values(fold_case: bool) -> np.ndarray:
    """A random-looking value per byte; A-Z may count as a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(GOLDEN))
    if fold_case:
        table[65:91] = table[97:123]
    return table


def separators() -> np.ndarray:
    """Which bytes separate words: the space and the controls 9 to 13."""
    out = np.zeros(256, bool)
    out[[9, 10, 11, 12, 13, 32]] = True
    return out


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray,
                separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each row's words start and end among them.

    Word hashes are differences of one running polynomial sum over the bytes,
    so the work is a few passes over the buffer whatever the word lengths.
    """
    inside = ~separator[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    last[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    out = np.empty(len(start), np.uint64)
    if len(start):
        span = min(len(data), int(max(WORD_BLOCK, (end - start).max())))
        up, down = powers(GOLDEN, span), powers(pow(GOLDEN, -1, 1 << 64), span)
        i = 0
        while i < len(start):
            at = start[i]
            j = int(np.searchsorted(end, at + span, "right"))
            sums = np.zeros(end[j - 1] - at + 1, np.uint64)
            np.cumsum(values[data[at:end[j - 1]]] * up[:len(sums) - 1], out=sums[1:])
            out[i:j] = (sums[end[i:j] - at] - sums[start[i:j] - at]) * down[start[i:j] - at]
            i = j
    return mix(out), np.searchsorted(start, offsets)


def pack(values: np.ndarray) -> bytes:
    """Integers byte by byte: all lowest bytes, then all next ones; high bytes then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def row_groups(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows with at most ``most`` bytes, or one longer row."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, min(to, n)
        at = to
