"""Ranked search against plain scoring of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from fleetcast.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, hits):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for (i, c), size in zip(counts, sizes):
            m = 75 + 25 * size * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:hits], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize(("tree_bytes", "hits"), [(16 << 20, 20), (400, 3)])
def test_ranks_equal_plain_scoring(spark, odd_docs, odd_rows, tree_bytes, hits):
    docs = [(r[0], r[1]) for r in odd_rows]
    items = [(i, docs[at][1]) for i, at in enumerate((0, 1, 3, 5, 6, 8, 9, 12, 20, 30, 40))]
    items += [(90, "one TWO, two; ☃"), (91, "unknown"), (None, "words"), (92, "a " * 50)]
    table = spark.createDataFrame([(i, t, 0) for i, t in items + items[:4]], "item_id long, text string, rank int")
    got = ranked_search.rank_documents(odd_docs, table, hits, tree_bytes, item_bytes=300).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_ranking(docs, items, hits)


def test_nothing_to_search(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.rank_documents(no_docs, items).collect() == []
    assert ranked_search.rank_documents(odd_docs, items.limit(0)).collect() == []
    assert ranked_search.rank_documents(odd_docs.withColumn("text", odd_docs.lang.substr(9, 1)), items).collect() == []


def test_search_ends_early():
    """A range of documents that can't hold a better one is never divided."""
    rng = np.random.default_rng(4)
    rows, columns = np.divmod(np.unique(rng.integers(0, 40 * 5000, 20_000)), 5000)
    weights = rng.integers(1, 1000, len(rows))
    weights[columns < 30] += 100_000
    tree = ranked_search.Tree(ranked_search.build_tree(rows, columns, weights), int(weights.max()))
    wanted, factors = np.arange(0, 40, 3), rng.integers(1, 9, 14)
    scores = np.zeros(5000, np.int64)
    for row, factor in zip(wanted, factors):
        scores[columns[rows == row]] += weights[rows == row] * factor
    read = []
    held, tree.held = tree.held, type("Counted", (), {"__getitem__": lambda _, at: read.append(at.size) or held[at]})()
    found, got = tree.search(wanted, factors, 5, 1)
    order = np.lexsort((found, -got))[:5]
    assert got[order].tolist() == sorted(scores, reverse=True)[:5] and (scores[found] == got).all()
    assert sum(read) < 20_000
