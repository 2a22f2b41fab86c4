"""Document fingerprints that tell which paragraphs two versions differ in: invertible Bloom lookup sketches.

A sketch adds each paragraph's digest to three of its cells. One sketch less another leaves the paragraphs
that only one version has; cells with a single digest left give it away, and taking it out of its other
cells frees the next. A fingerprint is large enough to give away all its own digests. So if two have different
sizes, or more differences than fit, both are made anew and larger, without the texts.

Paragraphs are lines; long ones are cut at places that depend on the words there alone, so an edit changes
only the paragraphs around it. Digests ignore white space and the case of A-Z.
"""

from __future__ import annotations

import base64
import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import mix64, read_documents, text_blocks, utf8_bytes, word_hashes

# Sizes that a sketch may have, so that most versions of a text have one size; and its cells for each digest, at least.
SIZES = 3 * np.ceil(2 * 1.5 ** np.arange(50)).astype(np.int64)
CELLS_PER_DIGEST = 1.4
CUT_EVERY = 8  # words, on average
PARTITION_BYTES = 16 << 20
MOST_RANGES = 20_000

_U = np.uint64


def paragraph_digests(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The different paragraphs' 64-bit digests of each text, and the text of each, ascending."""
    words, first = word_hashes(texts)
    if not len(words):
        return words, np.zeros(0, np.int64)
    data, offsets = utf8_bytes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    # A paragraph starts with a text, a line, or behind a word whose hash says so.
    spaces = np.isin(data, [0x20, *range(0x09, 0x0E)])
    starts = ~spaces
    first_byte = np.zeros(len(data) + 1, bool)
    first_byte[offsets] = True
    starts[1:] &= spaces[:-1] | first_byte[1:-1]
    line = np.cumsum(data == 0x0A)[np.flatnonzero(starts)]
    cut = np.ones(len(words), bool)
    cut[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1]) | (words[:-1] % _U(CUT_EVERY) == 0)
    at = np.flatnonzero(cut)
    place = np.arange(len(words)) - np.repeat(at, np.diff(np.append(at, len(words))))
    digests = mix64(np.add.reduceat(words * mix64(place.astype(np.uint64) + _U(1)), at))
    order = np.lexsort((digests, text[at]))
    digests, text = digests[order], text[at][order]
    new = np.ones(len(digests), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (text[1:] != text[:-1])
    return digests[new], text[new]


def cells_of(digests: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The three cells of each digest, one in each third of its sketch of ``cells`` (multiples of 3)."""
    cells = np.asarray(cells).astype(np.uint64)
    third = cells // _U(3)
    return np.stack([mix64(digests + _U(k + 1) * cells) % third + _U(k) * third for k in range(3)]).astype(np.int64)


def check(digests: np.ndarray) -> np.ndarray:
    return mix64(digests ^ _U(0xA5A5A5A5A5A5A5A5)).astype(np.uint32)


@dataclass
class Sketches:
    """Sketches of several texts in a row. ``cells`` has the size of each; every cell has the number of its
    digests, their sum and the sum of their checks."""

    cells: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    checks: np.ndarray

    @classmethod
    def empty(cls, cells: np.ndarray) -> Sketches:
        n = int(cells.sum())
        return cls(cells, np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint32))

    def places(self, digests: np.ndarray, text: np.ndarray) -> np.ndarray:
        return cells_of(digests, self.cells[text]) + (self.cells.cumsum() - self.cells)[text]

    def add(self, digests: np.ndarray, text: np.ndarray, sign: np.ndarray) -> np.ndarray:
        """Add digests, or take them out where ``sign`` is -1; returns their cells."""
        places, sign = self.places(digests, text), sign.astype(np.int64)
        sums, checks = digests * sign.view(np.uint64), check(digests) * sign.astype(np.uint32)
        for at in places:
            np.add.at(self.counts, at, sign)
            np.add.at(self.sums, at, sums)
            np.add.at(self.checks, at, checks)
        return places

    def take(self, texts: np.ndarray) -> Sketches:
        """The sketches of some texts, given as a mask."""
        at = np.repeat(texts, self.cells)
        return Sketches(self.cells[texts], self.counts[at], self.sums[at], self.checks[at])

    def less(self, other: Sketches) -> Sketches:
        return Sketches(self.cells, self.counts - other.counts, self.sums - other.sums, self.checks - other.checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of the text, digest and sign of all that the sketches give away, and which sketches got
        stuck (nothing is returned of these)."""
        rest = Sketches(self.cells, self.counts.copy(), self.sums.copy(), self.checks.copy())
        owner = np.repeat(np.arange(len(self.cells)), self.cells)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        look = np.arange(len(owner))
        while True:
            look = look[np.abs(rest.counts[look]) == 1]
            s = rest.counts[look]
            d = rest.sums[look] * s.view(np.uint64)
            pure = rest.checks[look] * s.astype(np.uint32) == check(d)
            d, s, p = d[pure], s[pure], owner[look[pure]]
            if not len(d):
                break
            _, one = np.unique(d ^ mix64(p.astype(np.uint64)), return_index=True)
            found.append((p[one], d[one], s[one]))
            look = rest.add(d[one], p[one], -s[one]).ravel()
        left = (rest.counts != 0) | (rest.sums != 0) | (rest.checks != 0)
        stuck = np.bincount(owner[left], minlength=len(self.cells)) > 0
        p, d, s = (np.concatenate(x) for x in zip(*found))
        return p[~stuck[p]], d[~stuck[p]], s[~stuck[p]], stuck


def sketch(digests: np.ndarray, text: np.ndarray, texts: int) -> Sketches:
    """A sketch of each text, large enough to give away all its digests. Its size depends on these alone."""
    step = np.searchsorted(SIZES, CELLS_PER_DIGEST * np.bincount(text, minlength=texts))
    while True:
        made = Sketches.empty(SIZES[step])
        made.add(digests, text, np.ones(len(text), np.int64))
        stuck = made.peel()[-1]
        if not stuck.any():
            return made
        step = step + stuck


def differences(old: tuple[np.ndarray, np.ndarray] | Sketches, new: tuple[np.ndarray, np.ndarray] | Sketches,
                pairs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paragraphs that only one version of each pair has, recovered from the versions' sketches (made here if
    digests are given): the pair's number, the digest, and 1 if the old version has it or -1 if the new one has."""
    old, new = (x if isinstance(x, Sketches) else sketch(*x, pairs) for x in (old, new))
    same = old.cells == new.cells
    p, d, s, stuck = old.take(same).less(new.take(same)).peel()
    found = [(np.flatnonzero(same)[p], d, s)]
    # Sketches of two sizes, or with too many differences for theirs, are made anew and larger.
    again = ~same
    again[same] = stuck
    if again.any():
        (p, d, s, _), (q, e, t, _) = old.take(again).peel(), new.take(again).peel()
        p, d, s = np.concatenate([p, q]), np.concatenate([d, e]), np.concatenate([s, -t])
        step = np.searchsorted(SIZES, CELLS_PER_DIGEST * np.bincount(p, minlength=again.sum()))
        number = np.flatnonzero(again)
        while len(number):
            both = Sketches.empty(SIZES[step])
            both.add(d, p, s)
            at, digest, sign, stuck = both.peel()
            found.append((number[at], digest, sign))
            keep, place = stuck[p], stuck.cumsum() - 1
            p, d, s = place[p[keep]], d[keep], s[keep]
            number, step = number[stuck], step[stuck] + 1
    return tuple(np.concatenate(x) for x in zip(*found))


def likeness(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray], pairs: int,
             apart: np.ndarray | None = None) -> np.ndarray:
    """Of both versions' different paragraphs, the part that the other one has too; 1 without any. ``apart``
    has the pair of each difference, if these are known."""
    total = np.bincount(old[1], minlength=pairs) + np.bincount(new[1], minlength=pairs)
    apart = np.bincount(differences(old, new, pairs)[0] if apart is None else apart, minlength=pairs)
    return np.where(total > 0, 1 - apart / np.maximum(total, 1), 1.0)


def write_fingerprints(made: Sketches, texts: list[str]) -> list[str]:
    """Each document's fingerprint as text: a checksum of the document and the sketch of its paragraphs."""
    ends = made.cells.cumsum()
    parts = made.counts.astype("u1"), made.checks.astype("<u4"), made.sums.astype("<u8")
    return [base64.b64encode(zlib.crc32(t.encode()).to_bytes(4, "little") + b"".join(x[a:b].tobytes() for x in parts)).decode()
            for t, a, b in zip(texts, ends - made.cells, ends)]


def read_fingerprints(fingerprints: list[str]) -> Sketches:
    """The sketches in fingerprints, for :func:`differences`."""
    data = [base64.b64decode(f)[4:] for f in fingerprints]
    cells = np.array([len(x) // 13 for x in data], np.int64)

    def column(kind: str, first: int, last: int) -> np.ndarray:
        return np.frombuffer(b"".join(x[first * n:last * n] for x, n in zip(data, cells)), kind)

    return Sketches(cells, column("u1", 0, 1).astype(np.int64), column("<u8", 5, 13), column("<u4", 1, 5))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare(texts: list[str], following: list[str]) -> dict[str, list]:
    """Fingerprints of texts and of their edited versions, the digests of the paragraphs in which these
    differ, and the likenesses."""
    changed = [edited(t, f) for t, f in zip(texts, following)]
    n = len(texts)
    own, other, next_one = (paragraph_digests(pa.array(x, pa.large_string())) for x in (texts, changed, following))
    own_sketch, other_sketch, next_sketch = (sketch(*x, n) for x in (own, other, next_one))
    pair, digest, sign = differences(own_sketch, other_sketch, n)

    def recovered(side: int) -> pa.ListArray:
        p, d = pair[sign == side], digest[sign == side].view(np.int64)
        order = np.lexsort((d, p))
        return pa.ListArray.from_arrays(np.searchsorted(p[order], np.arange(n + 1)).astype(np.int32), d[order])

    return {"n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
            "fingerprint": write_fingerprints(own_sketch, texts),
            "edited_fingerprint": write_fingerprints(other_sketch, changed),
            "near_edited": likeness(own, other, n, pair),
            "near_next": likeness(own, next_one, n, differences(own_sketch, next_sketch, n)[0]),
            "removed": recovered(1), "added": recovered(-1)}


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, removed array<long>, added array<long>")


def id_ranges(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` with ``part``: the number of its range of ids, of about equal numbers of rows, the highest ids first.
    Null ids are behind all others."""
    bounds = docs.select(F.col("doc_id").cast("double").alias("at")).approxQuantile(
        "at", [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    # A bound of 0 beside the others keeps the least number of ranges that a bucketizer takes.
    splits = [-math.inf, *sorted({0.0, *bounds}), math.inf]
    ranges = Bucketizer(splits=splits, inputCol="at", outputCol="range")
    at = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    return (ranges.transform(docs.withColumn("at", at))
            .withColumn("part", (len(splits) - 2 - F.col("range")).cast("int")).drop("at", "range"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (``doc_id, text``; null as empty) and its edited version, in which the
    second half is replaced by the beginning of the next document's text.

    The next document has the next smaller id; after the smallest comes the largest. Rows with one id follow
    one another by text; a single row follows itself. Each task takes a range of ids, behind which
    stands a copy of the first row of the range after it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    docs = id_ranges(docs, int(min(max(1, total // PARTITION_BYTES), MOST_RANGES)))

    # The first row of each range: one text for each range, found by its id.
    tops = docs.groupBy("part").agg(F.max("doc_id").alias("top"))
    parts = sorted(r.part for r in tops.collect())
    before = docs.sparkSession.createDataFrame(list(zip(parts, parts[-1:] + parts[:-1])), "part int, part_before int")
    tops = tops.join(F.broadcast(before), "part").withColumnRenamed("part", "top_part")
    first = (docs.join(F.broadcast(tops), (F.col("part") == F.col("top_part")) & F.col("doc_id").eqNullSafe(F.col("top")))
             .groupBy("part_before").agg(F.max("text").alias("text")))
    rows = (docs.select("part", F.lit(False).alias("copied"), "doc_id", "text")
            .union(first.select("part_before", F.lit(True), F.lit(None).cast("long"), "text"))
            .repartitionById(max(parts, default=0) + 1, "part")
            .sortWithinPartitions("copied", F.desc("doc_id"), F.desc("text")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for batch in batches:
            for at, block in text_blocks(batch.column(1)):
                ids += batch.column(0)[at:at + len(block)].to_pylist()
                texts += block.to_pylist()
                if len(ids) > 1:
                    yield pa.RecordBatch.from_pydict({"doc_id": ids[:-1], **compare(texts[:-1], texts[1:])}, schema=layout)
                ids, texts = ids[-1:], texts[-1:]

    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
    layout = pa.schema([(n, types[t]) for n, t in (f.split() for f in RESULT.split(", "))])
    return rows.select("doc_id", "text").mapInArrow(read, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version, with their likenesses."""
    return compare_with_next(read_documents(spark, folder))
