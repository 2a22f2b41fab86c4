"""Ranked lexical search: the documents that match a text best, by the usual weighting of term frequencies.

Each stretch of the documents gets an index of its own, a quadtree over the grid of terms and documents. A cell
holds the greatest weight of any term in any document inside it; empty cells are left out, and a cell with a single
entry isn't divided further. An item's terms are rows of the grid. Its search goes down all these rows together, over
ranges of documents: the sum of their cells' weights bounds the score of every document in a range, so the most
promising ranges come first, and the search ends when no other range can hold a better document.

All weights are whole numbers, so that scores are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import mix64, range_hashes, read_documents, text_blocks, utf8_bytes
from fleetcast.plans.runtime import materialize

HITS = 20
# Text that one quadtree covers, and items that are searched for at once, in bytes.
TREE_BYTES = 5 << 20
ITEM_BYTES = 8 << 20
# Ranges of documents that are divided in one step.
RANGES = 256

# Bytes of terms: letters, digits, and all bytes of characters beyond ASCII.
_IN_TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ONES = np.array([i.bit_count() for i in range(16)], np.uint8)


def text_terms(texts: pa.LargeStringArray, hashed: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of the texts, and the number of terms of each text."""
    joined = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\0", pa.large_string()))
    data, offsets = utf8_bytes(joined)
    inner = np.append(_IN_TERM[data], False)
    starts = np.flatnonzero(inner[1:] & ~inner[:-1]) + 1
    if inner[0]:
        starts = np.append(0, starts)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not hashed:
        return starts, counts
    return range_hashes(_LOWER[data], starts, np.flatnonzero(inner[:-1] & ~inner[1:]) + 1), counts


# The quadtree --------------------------------------------------------------------------

def _spread(x: np.ndarray) -> np.ndarray:
    """Bits of 32-bit numbers, with a zero before each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


def _gather(x: np.ndarray) -> np.ndarray:
    """The reverse of :func:`_spread`; the other bits don't matter."""
    x = x & 0x5555555555555555
    for shift, mask in ((1, 0x3333333333333333), (2, 0x0F0F0F0F0F0F0F0F), (4, 0x00FF00FF00FF00FF),
                        (8, 0x0000FFFF0000FFFF), (16, 0x00000000FFFFFFFF)):
        x = (x | x >> shift) & mask
    return x


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed with their leading, mostly empty bytes apart."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(kind).ravel()


def build_tree(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> dict[str, int | bytes]:
    """Quadtree of the weights at different places of a grid, level by level: for each cell which of its quarters hold
    anything (none if it has a single entry), and how far its greatest weight is below that of the cell around it;
    for single entries also their place."""
    depth = max(1, int(max(rows.max(), columns.max())).bit_length())
    codes = _spread(rows) << 1 | _spread(columns)
    order = np.argsort(codes)
    codes, weights = codes[order], weights[order]
    quarters, drops, singles = [], [], []
    starts, above = np.zeros(1, np.int64), weights.max(keepdims=True)
    for level in range(depth + 1):
        greatest = np.maximum.reduceat(weights, starts)
        drops.append((above - greatest).astype(np.uint32))
        sizes = np.diff(np.append(starts, len(codes)))
        divided = sizes > 1
        singles.append(codes[starts[~divided]])
        inside = np.repeat(divided, sizes)
        cell = np.repeat(np.arange(len(starts)), sizes)[inside]
        codes, weights = codes[inside], weights[inside]
        held = np.zeros(len(starts), np.uint8)
        if len(codes):
            prefix = codes >> 2 * (depth - 1 - level)
            starts = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
            parents = cell[starts]
            np.add.at(held, parents, (1 << (prefix[starts] & 3)).astype(np.uint8))
            above = greatest[parents]
        quarters.append(held)
        if not len(codes):
            break
    held, places = np.concatenate(quarters), np.concatenate(singles)
    padded = np.append(held, np.zeros(len(held) % 2, np.uint8))
    return {"depth": depth, "cells": len(held), "singles": len(places),
            "quarters": _pack(padded[::2] | padded[1::2] << 4), "drops": _pack(np.concatenate(drops)),
            "places": _pack(np.diff(places, prepend=0))}


class Tree:
    """A quadtree ready for searching. The last cell stands for nothing."""

    def __init__(self, tree: dict[str, int | bytes], top: int):
        n = tree["cells"]
        pairs = _unpack(tree["quarters"], -(-n // 2), np.uint8)
        held = np.column_stack([pairs & 15, pairs >> 4]).ravel()[:n]
        children = _ONES[held]
        self.depth = tree["depth"]
        self.none = n
        self.held = np.append(held, np.uint8(0))
        self.first = np.append(1 + np.cumsum(children, dtype=np.int32) - children, 0).astype(np.int32)
        # The place of a single entry; -1 for cells that are divided, and -2 for none.
        places = np.cumsum(_unpack(tree["places"], tree["singles"], np.int64))
        self.row, self.column = np.full(n + 1, -1, np.int32), np.full(n + 1, -1, np.int32)
        single = np.flatnonzero(held == 0)
        self.row[single], self.column[single] = _gather(places >> 1), _gather(places)
        self.row[n] = self.column[n] = -2
        # Greatest weights from the top down, one level after the other.
        drops = _unpack(tree["drops"], n, np.uint32).astype(np.int64)
        self.weight = np.zeros(n + 1, np.int64)
        self.weight[0] = top
        begin, end = 0, 1
        while end < n:
            parents = np.repeat(np.arange(begin, end), children[begin:end])
            begin, end = end, end + len(parents)
            self.weight[begin:end] = self.weight[parents] - drops[begin:end]

    def search(self, rows: np.ndarray, factors: np.ndarray, hits: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the best ``hits`` columns, and of all equal to the last of them, with a score of
        ``least`` or more. A column's score is the sum over ``rows`` of its weight there times the row's factor."""
        columns, scores = [], []
        best: list[int] = []
        start = np.where((self.row[0] < 0) | (self.row[0] == rows), 0, self.none)[None]
        queue = [(-int(self.weight[start[0]] @ factors), 0, 0, np.zeros(1, np.int64), start, np.arange(len(rows)))]
        made = 0
        while queue and -queue[0][0] >= least:
            _, _, level, column, cells, terms = heapq.heappop(queue)
            live = np.flatnonzero((cells != self.none).any(0))
            cells, terms = cells[:, live], terms[live]
            below = self.depth - 1 - level
            held, first, at = self.held[cells], self.first[cells], self.column[cells]
            divided = held != 0
            found, parts = [], []
            for half in (0, 1):
                quarter = (1 << (2 * (rows[terms] >> below & 1) + half)).astype(np.uint8)
                side = column * 2 + half
                inner = np.where(held & quarter != 0, first + _ONES[held & (quarter - 1)], self.none)
                some = np.where(divided, inner, np.where(at >> below == side[:, None], cells, self.none))
                own = self.row[some]
                parts.append(np.where((own == -1) | (own == rows[terms]), some, self.none))
                found.append(side)
            column, cells = np.concatenate(found), np.concatenate(parts)
            bounds = self.weight[cells] @ factors[terms]
            chosen = np.flatnonzero(bounds >= least)
            chosen = chosen[np.argsort(-bounds[chosen], kind="stable")]
            if below == 0:
                columns.append(column[chosen])
                scores.append(bounds[chosen])
                best = heapq.nlargest(hits, best + bounds[chosen[:hits]].tolist())
                if len(best) == hits:
                    least = max(least, best[-1])
                continue
            for i in range(0, len(chosen), RANGES):
                some = chosen[i:i + RANGES]
                made += 1
                heapq.heappush(queue, (-int(bounds[some[0]]), made, level + 1, column[some], cells[some], terms))
        if not columns:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        column, score = np.concatenate(columns), np.concatenate(scores)
        return column[score >= least], score[score >= least]


# The index -----------------------------------------------------------------------------

INDEX = ("docs binary, n_docs int, terms binary, holders binary, n_terms int, depth int, cells int, singles int, top long, "
         "quarters binary, drops binary, places binary")


def count_terms(docs: DataFrame) -> tuple[int, int]:
    """Number of documents with a term, and of all their terms with repeats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                n = text_terms(texts, hashed=False)[1]
                yield pa.RecordBatch.from_pydict({"docs": [int((n > 0).sum())], "terms": [int(n.sum())]})

    row = docs.select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def build_index(docs: DataFrame, tree_bytes: int = TREE_BYTES) -> tuple[DataFrame, int]:
    """A written index over the texts of ``docs`` (``doc_id, text``), a row for each stretch of about ``tree_bytes``
    of text, and the number of documents with a term."""
    n_docs, n_terms = count_terms(docs)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch.column(1), tree_bytes):
                hashes, lengths = text_terms(texts)
                if not len(hashes):
                    continue
                terms, row = np.unique(hashes, return_inverse=True)
                entries, times = np.unique(row * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
                row, column = np.divmod(entries, len(texts))
                length = 75 + 25 * lengths * n_docs // n_terms
                weight = 1_000_000_000 * times // (1000 * times + 12 * length[column])
                tree = build_tree(row, column, weight)
                ids = batch.column(0)[at:at + len(texts)].to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "docs": _pack(ids), "n_docs": len(ids), "terms": _pack(terms), "n_terms": len(terms),
                    "holders": _pack(np.bincount(row).astype(np.uint32)), **tree, "top": int(weight.max())}],
                    schema=pa.schema([(name, {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}[kind])
                                      for name, kind in (c.split() for c in INDEX.split(", "))]))

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, INDEX), "search-index"), n_docs


def _places(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ascending ``wanted`` terms are among ``terms``, and where."""
    place = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    there = np.flatnonzero(terms[place] == wanted)
    return there, place[there]


def count_holders(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """The number of documents that hold each of the ascending ``wanted`` terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for r in batch.to_pylist():
                there, place = _places(_unpack(r["terms"], r["n_terms"], np.uint64), wanted)
                total[there] += _unpack(r["holders"], r["n_terms"], np.uint32)[place]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": found, "n": total[found]})

    rows = (index.select("terms", "holders", "n_terms").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(len(wanted), np.int64)
    total[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return total


def _search_block(index: DataFrame, n_docs: int, texts: list[str | None], hits: int) -> DataFrame:
    """``item, doc_id, score`` of at least the best documents for each text, by its number in the list."""
    hashes, counts = text_terms(pa.array([t or "" for t in texts], pa.large_string()))
    wanted = np.unique(hashes)
    holders = count_holders(index, wanted)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    items = []
    for terms in np.split(np.searchsorted(wanted, hashes), np.cumsum(counts)[:-1]):
        own, times = np.unique(terms, return_counts=True)
        items.append((own, times * weight[own]))
    shared = index.sparkSession.sparkContext.broadcast((wanted, items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, items = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for r in batch.to_pylist():
                tree, ids = Tree(r, r["top"]), _unpack(r["docs"], r["n_docs"], np.int64)
                row = np.full(len(wanted), -1, np.int64)
                there, place = _places(_unpack(r["terms"], r["n_terms"], np.uint64), wanted)
                row[there] = place
                for i, (terms, factors) in enumerate(items):
                    known = (row[terms] >= 0) & (factors > 0)
                    if not known.any():
                        continue
                    docs, scores = best[i]
                    least = int(scores[-1]) if len(scores) == hits else 1
                    columns, found = tree.search(row[terms[known]], factors[known], hits, least)
                    docs, scores = np.append(docs, ids[columns]), np.append(scores, found)
                    order = np.lexsort((docs, -scores))[:hits]
                    best[i] = docs[order], scores[order]
        yield pa.RecordBatch.from_pydict({
            "item": np.repeat(np.arange(len(items)), [len(d) for d, _ in best]),
            "doc_id": np.concatenate([d for d, _ in best]), "score": np.concatenate([s for _, s in best])})

    return index.mapInArrow(search, "item long, doc_id long, score long")


def _blocks(items: Iterable, limit: int) -> Iterator[list]:
    block, size = [], 0
    for row in items:
        block.append(row)
        size += len(row.text or "") + 1
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, hits: int = HITS, tree_bytes: int = TREE_BYTES,
                   item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``hits`` best documents (``doc_id, text``) for each item (``item_id, text``): ``item_id, rank, doc_id, score``.

    Only documents that share a term with the item count; of equal scores the smaller ``doc_id`` comes first. A null text
    has no terms. Items given twice are ranked once; of different texts with one ``item_id`` each has ranks of its
    own. Repeated documents each take a rank. Items are taken in blocks, so there may be any number of them.
    """
    spark = docs.sparkSession
    index, n_docs = build_index(docs, tree_bytes)
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if not n_docs:
        return result
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for block in _blocks(items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator(), item_bytes):
        ids = spark.createDataFrame(pa.table({"item": pa.array(range(len(block)), pa.int64()),
                                              "item_id": pa.array([r.item_id for r in block], pa.int64())}))
        found = _search_block(index, n_docs, [r.text for r in block], hits)
        ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= hits)
        result = result.union(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents of a data folder for each of its benchmark items."""
    return rank_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
