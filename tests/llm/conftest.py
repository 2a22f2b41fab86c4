"""A small table of odd documents, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, shard string"


@pytest.fixture(scope="session")
def odd_rows():
    rng = random.Random(3)
    words = [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(60)]
    rows = [None, "", " \t\n", "one", "One", "two words", "a  b\n c", "a b c", "☃ é Σ", "<s> </s>▁▁ x", "longest " * 20_000]
    base = [rng.choice(words) for _ in range(200)]
    rows += [" ".join(base)] * 5
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randint(1, 8)):
            near[rng.randrange(200)] = rng.choice(words)
        rows.append(" ".join(near))
    rows += [" ".join(rng.choices(words, k=rng.randint(3, 90))) for _ in range(60)]
    return [(i * 7 % 1000, t, None if i % 9 == 0 else "en", [None, "a", "b", "ä"][i % 4], None, 0.5, "x", None)
            for i, t in enumerate(rows)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
