"""The language model against a plain one, and the quality counts against plain loops."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetcast.llm import perplexity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = ["the cat sat on the mat", "the dog sat on the log 12 times", "a cat and a dog", "the cat and the dog sat", "Zoë sat"]


def plain_model(texts):
    """Modified Kneser-Ney from its definition: probabilities of a byte behind a context of up to four bytes."""
    size = perplexity.ORDER
    grams = Counter()
    for text in texts:
        data = b"\0" * (size - 1) + re.sub(rb"[0-9]", b"0", text.encode())
        grams.update(data[i - size + 1:i + 1] for i in range(size - 1, len(data)))
    counts = {size: grams}
    for k in range(size - 1, 0, -1):
        counts[k] = Counter(g[-k:] for g in {g[-k - 1:] for g in grams})
    followers, off = defaultdict(dict), {}
    for k, some in counts.items():
        n = Counter(min(c, 5) for c in some.values())
        for i in (1, 2, 3):
            off[k, i] = i / 2
            if n[1] and n[i]:
                off[k, i] = min(max(i - (i + 1) * n[1] / (n[1] + 2 * n[2]) * n[i + 1] / n[i], 0.1), i)
        for gram, c in some.items():
            followers[k, gram[:-1]][gram[-1]] = c

    def probability(context, byte):
        k = len(context) + 1
        shorter = probability(context[1:], byte) if context else 1 / 256
        seen = followers.get((k, context))
        if not seen:
            return shorter
        total, share, left = sum(seen.values()), 0.0, 0.0
        for b, c in seen.items():
            kept = k <= 2 or c >= perplexity.FEWEST
            left += off[k, min(c, 3)] if kept else c
            if b == byte and kept:
                share = c - off[k, min(c, 3)]
        return (share + left * shorter) / total

    return probability


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, "en") for t in TEXTS] + [("le chat et le chien", "fr"), ("### $$$ ###", "en"), (None, "fr")]
    return perplexity.ngram_model(spark.createDataFrame(rows, "text string, lang string")).persist()


@pytest.mark.parametrize("part_bytes", [1 << 20, 1200])
def test_model_equals_a_plain_one(spark, model, part_bytes):
    texts = [*TEXTS, "a log on the cat", "qqq ☃", ""]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    parts = [p for p, _, _ in perplexity.model_parts(model, part_bytes)]
    assert (len(parts) > 3) == (part_bytes == 1200)
    got = {r.doc_id: r for r in perplexity.score_texts(docs, model, part_bytes).collect()}
    probability = plain_model(TEXTS)
    assert sum(probability(b"e ca", b) for b in range(256)) == pytest.approx(1)
    for i, text in enumerate(texts):
        data = b"\0" * 4 + re.sub(rb"[0-9]", b"0", text.encode())
        logs = [math.log(probability(data[k - 4:k], data[k])) for k in range(4, len(data))]
        assert got[i]._bytes == len(logs)
        assert got[i]._sum / perplexity.STEPS == pytest.approx(sum(logs), abs=0.004 * len(logs) + 1e-9)


def test_counts(spark, odd_docs, odd_rows):
    extra = [(5000, "a b c d e f\na b c d e g\n\n \na b c d e f\n#a $b", "en"), (5001, "x x x x x x x", None)]
    docs = odd_docs.select("doc_id", "text", "lang").union(spark.createDataFrame(extra, "doc_id long, text string, lang string"))
    got = {r.doc_id: r for r in perplexity.judge_quality(docs).collect()}
    rows = [(r[0], r[1] or "") for r in odd_rows] + [(i, t) for i, t, _ in extra]
    assert len(got) == len(rows)
    for i, text in rows:
        words, lines = WORDS.findall(text), [line for line in text.split("\n") if WORDS.search(line)]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(got[i][c] for c in perplexity.COUNTS) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert got[i].base_failed == failed and not (failed and got[i].kept)
        assert (got[i].perplexity is None) == (text == "")


def test_noise_is_rejected(spark):
    """Prose made up from few syllables, and two kinds of noise."""
    rng = np.random.default_rng(8)
    syllables = ["the", "an", "re", "in", "to", "er", "on", "sha"]

    def prose(n):
        return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n))

    rows = [(i, prose(rng.integers(12, 200)), "en") for i in range(300)]
    rows += [(1000 + i, " ".join("".join(chr(c) for c in rng.integers(97, 123, 6)) for _ in range(40)), "en") for i in range(5)]
    rows += [(2000 + i, " ".join(w + "%&$"[i % 3] * 3 for w in prose(60).split()), "en") for i in range(6)]
    got = perplexity.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in got if not r.kept and not r.base_failed} == {i for i, _, _ in rows if i >= 1000}


def test_no_documents(no_docs):
    assert perplexity.judge_quality(no_docs).collect() == []
