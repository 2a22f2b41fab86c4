"""Helpers that several corpus operators share: reading the tables, size-checked broadcasts
and vectorised word hashing over Arrow string columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One run of ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Largest side, in bytes, that is broadcast to every executor.
BROADCAST_BYTES = 32 << 20

# Texts are taken through numpy in pieces of about this many bytes, to bound memory.
BLOCK_BYTES = 1 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """``broadcast(df)`` when its rows, of at most ``row_bytes`` bytes each, fit
    ``BROADCAST_BYTES``; else ``df`` itself, whose join then shuffles. ``df`` should be a
    written table, as its rows are counted here."""
    most = BROADCAST_BYTES // row_bytes
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def with_given_columns(docs: DataFrame, added: Iterable[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``change(docs)`` with the columns of ``docs`` as given, also those named like one that ``change`` adds."""
    aside = {c: f"_given_{c}" for c in docs.columns if c in added}
    return change(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a string column (nulls as empty texts) of about ``limit`` bytes,
    each with the position of its first text. A longer text is a slice of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, texts[first:last]
        first = last


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of each text in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of bytes, equal for equal stretches wherever they stand: what all bytes up to the end
    add up to, less those before the start, moved to the front."""
    up, down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(data), base, np.uint64)))
                for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    running = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1]))
    return mix64((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, in order, and each text's first word's
    position among them (one more entry than texts). Words are runs of bytes other than
    ASCII white space, with A-Z in lower case."""
    data, offsets = utf8_bytes(texts)
    inner = ~_SPACES[data]
    starts = inner.copy()
    starts[1:] &= ~inner[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inner[cuts]
    at = np.flatnonzero(starts)
    first = np.searchsorted(at, offsets)
    if not len(at):
        return np.zeros(0, np.uint64), first
    letters = np.flatnonzero(inner)
    head = np.searchsorted(letters, at)
    lengths = np.diff(np.append(head, len(letters)))
    place = np.arange(len(letters)) - np.repeat(head, lengths)
    values = (_LOWER[data[letters]].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    return mix64(np.add.reduceat(values, head) + lengths.astype(np.uint64)), first


def shingle_sets(texts: pa.LargeStringArray, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``words`` consecutive words, as sorted 64-bit hashes.
    A text with fewer words has its whole sequence as one; one without words has none."""
    hashes, first = word_hashes(texts)
    factors = mix64(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(hashes) - words + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(words):
        rolled += hashes[k:k + n] * factors[k]
    rolled = mix64(rolled + np.uint64(words))
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= words:
            yield np.unique(rolled[lo:hi - words + 1])
        elif hi > lo:
            whole = hashes[lo:hi] * factors[:hi - lo]
            yield mix64(whole.sum(dtype=np.uint64, keepdims=True) + np.uint64(hi - lo))
        else:
            yield np.zeros(0, np.uint64)
