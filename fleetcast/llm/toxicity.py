"""Toxicity scores from the nearest labelled examples.

Examples and texts are TF-IDF vectors over the terms that tell toxic examples from others: words,
and beginnings of words for languages that build them. The examples with the largest cosine are
found exactly through an inverted index in blocks: a block's largest weight of each term bounds
every cosine in it, and a block whose bound is below a text's current neighbours is skipped.
The neighbours' labels, weighted by closeness, are the vote; a logistic curve fitted on
the examples' votes for one another turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import read_documents, text_blocks, with_given_columns
from fleetcast.plans.runtime import materialize

# Labelled documents of each label that are kept as examples: the bound of what is learnt from.
EXAMPLES_PER_LABEL = 2_500

NEIGHBOURS = 9
BLOCK = 64
PREFIXES = range(4, 9)
REMEMBERED_WORDS = 500_000
REMEMBERED_TEXTS = 50_000

# Weight of a term that all texts have, so that one chance term doesn't decide alone.
COMMON_WEIGHT = 6.0

# Least evidence (log-likelihood ratio, chi-squared with one degree) for a term to count.
LEAST_EVIDENCE = 15.0

# Columns that scoring adds to the documents.
ADDED = {"score": "double", "predicted": "int", "neighbours": "array<long>", "closeness": "array<double>"}

_WORD = re.compile(r"[^\W\d_]+")

# Numbers of a text's terms, ascending, with how often it has them.
TermCounts = tuple[tuple[int, int], ...]


def terms_of(word: str) -> list[str]:
    return [word, *[word[:k] + "*" for k in PREFIXES if len(word) > k]]


class Vocabulary:
    """Numbers of telling terms, from 1 on. Number 0 is a term that all texts have once."""

    def __init__(self, terms: list[str]):
        self.terms = {t: i for i, t in enumerate(terms, 1)}
        self.known: dict[str, tuple[int, ...]] = {}

    def count(self, texts: list[str]) -> list[TermCounts]:
        """The telling terms of each text."""
        split = [_WORD.findall(t.lower()) for t in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        for w in words.difference(self.known):
            self.known[w] = tuple(self.terms[t] for t in terms_of(w) if t in self.terms)
        found = (Counter(chain.from_iterable(filter(None, map(self.known.__getitem__, words)))) for words in split)
        return [((0, 1), *sorted(c.items())) for c in found]


class ToxicityModel:
    """Different example vectors with the share of toxic ones of each, in an inverted index.

    A term has one posting list for each block of ``BLOCK`` examples, with the places and weights of those that
    have it, and ``most``, the largest weight in it.
    """

    def __init__(self, vocabulary: Vocabulary, idf: np.ndarray, examples: list[TermCounts], rates: np.ndarray, doc_ids: np.ndarray):
        self.vocabulary, self.examples, self.rates, self.doc_ids = vocabulary, examples, rates, doc_ids
        self.idf = np.append(COMMON_WEIGHT, idf)
        self.slope, self.offset = 0.0, -np.inf
        self.found: dict[TermCounts, tuple[np.ndarray, np.ndarray]] = {}
        blocks = -(-len(examples) // BLOCK)
        vectors = [self.weigh(x) for x in examples]
        who = np.repeat(np.arange(len(examples)), [len(t) for t, _ in vectors])
        term, weight = (np.concatenate([np.zeros(0, kind), *x]) for kind, x in zip((np.int64, np.float64), list(zip(*vectors)) or [(), ()]))
        order = np.lexsort((who, term))
        self.places, self.weights = who[order] % BLOCK, weight[order]
        lists = term[order] * blocks + who[order] // BLOCK
        self.starts = np.searchsorted(lists, np.arange(len(self.idf) * blocks + 1))
        self.most = np.zeros(len(self.idf) * blocks)
        np.maximum.at(self.most, lists, self.weights)
        self.most = self.most.reshape(len(self.idf), blocks)

    def weigh(self, counts: TermCounts) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and their TF-IDF weights, as a vector of length 1."""
        terms, n = np.array(counts).T
        weights = (1 + np.log(n)) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def neighbours(self, counts: TermCounts, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and numbers of the nearest examples, closest first, leaving out example ``without``.

        Blocks are read by falling bound, until none can hold a closer example than those found."""
        terms, weights = self.weigh(counts)
        bound = weights @ self.most[terms]
        k, blocks = min(NEIGHBOURS, len(self.examples)), len(bound)
        best, who = np.full(k, -1.0), np.zeros(k, np.int64)
        for b in np.argsort(-bound, kind="stable").tolist():
            if bound[b] <= best[-1]:
                break
            cosine = np.zeros(min(BLOCK, len(self.examples) - b * BLOCK))
            lists = terms * blocks + b
            for w, start, stop in zip(weights.tolist(), self.starts[lists].tolist(), self.starts[lists + 1].tolist()):
                if start < stop:
                    cosine[self.places[start:stop]] += w * self.weights[start:stop]
            if without // BLOCK == b:
                cosine[without % BLOCK] = -1
            best, who = np.append(best, cosine), np.append(who, b * BLOCK + np.arange(len(cosine)))
            top = np.argsort(-best, kind="stable")[:k]
            best, who = best[top], who[top]
        return best, who

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`neighbours` of each text. Texts with the same telling terms are looked up once."""
        counts = self.vocabulary.count(texts)
        if len(self.found) > REMEMBERED_TEXTS:
            self.found.clear()
        for c in set(counts).difference(self.found):
            self.found[c] = self.neighbours(c)
        return tuple(np.stack(x) for x in zip(*(self.found[c] for c in counts)))

    def votes(self, cosine: np.ndarray, who: np.ndarray) -> np.ndarray:
        weight = np.where(cosine < 0, 0, 1 / (0.02 + np.clip(1 - cosine, 0, None)) ** 2)
        return (weight * self.rates[who]).sum(1) / np.maximum(weight.sum(1), 1e-9)

    def score(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * votes + self.offset)))


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``labelled`` (``doc_id, text, toxic``), a bounded set such as :func:`labelled_documents` draws.

    ``weight``, if there is such a column, says how many labelled documents a row stands for. Rows with a null
    label are left out; a null text counts as empty. Without any rows the model scores every text 0.
    """
    weight = F.col("weight").cast("double") if "weight" in labelled.columns else F.lit(1.0)
    examples = materialize(labelled.filter("toxic is not null").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"), weight.alias("weight")),
        "examples").repartition(12)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch.column(1)):
                seen: tuple[Counter, Counter] = Counter(), Counter()
                for toxic, text in zip(batch.column(2)[at:at + len(texts)].to_pylist(), texts.to_pylist()):
                    seen[toxic].update(set(chain.from_iterable(map(terms_of, set(_WORD.findall(text.lower()))))))
                terms = [*seen[0].keys() | seen[1].keys()]
                yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "a": pa.array([seen[1][t] for t in terms], pa.int64()),
                                                  "b": pa.array([seen[0][t] for t in terms], pa.int64())})

    mass = {r.toxic: r for r in examples.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("weight").alias("all")).collect()}
    n0, n1 = (mass[label].n if label in mass else 0 for label in (0, 1))
    all0, all1 = (mass[label]["all"] if label in mass else 0.0 for label in (0, 1))
    if not n0 + n1:
        return ToxicityModel(Vocabulary([]), np.zeros(0), [], np.zeros(0), np.zeros(0, np.int64))
    a, b = F.col("a"), F.col("b")
    rate = (a + b) / F.lit(n1 + n0)

    def part(seen, expected):
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    evidence = (part(a, n1 * rate) + part(b, n0 * rate)
                + part(n1 - a, n1 * (1 - rate)) + part(n0 - b, n0 * (1 - rate)))
    terms = (examples.mapInArrow(count, "term string, a long, b long").groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
             .filter(a * n0 > 3 * b * n1).filter(evidence >= LEAST_EVIDENCE).orderBy("term").collect())
    # Shares as in all labelled documents, not as in the examples.
    df = np.array([r.a * all1 / max(1, n1) + r.b * all0 / max(1, n0) for r in terms])
    vocabulary = Vocabulary([r.term for r in terms])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch.column(1)):
                counts = vocabulary.count(texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(texts)) for c in (0, 2, 3)),
                     *(pa.array([[x[side] for x in c] for c in counts], pa.list_(pa.int32())) for side in (0, 1))],
                    names=["doc_id", "toxic", "weight", "terms", "counts"])

    layout = "doc_id long, toxic int, weight double, terms array<int>, counts array<int>"
    rows = examples.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(vectors, layout).collect()
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.toxic)):
        groups[tuple(zip(r.terms, r.counts))].append(r)
    different = sorted(groups)
    ones = np.array([sum(r.weight * r.toxic for r in groups[c]) for c in different])
    every = np.array([sum(r.weight for r in groups[c]) for c in different])
    model = ToxicityModel(vocabulary, np.log((1 + all0 + all1) / (1 + df)), different, ones / every,
                          np.array([groups[c][0].doc_id for c in different]))
    fit_curve(model, ones, every, [len(groups[c]) == 1 for c in different])
    return model


def fit_curve(model: ToxicityModel, ones: np.ndarray, every: np.ndarray, single: list[bool]) -> None:
    """Logistic curve from votes to shares of toxic ones, fitted on each example vector's vote by the others
    (weighted Newton steps with a weak pull to slope 8 and offset -4). A vector of several
    examples is its own neighbour, as one of them would find the others there."""
    near = [model.neighbours(c, i if alone else -1) for i, (c, alone) in enumerate(zip(model.examples, single))]
    vote = model.votes(*(np.stack(x) for x in zip(*near)))
    x, at, start = np.stack([vote, np.ones_like(vote)], 1), np.array([8.0, -4.0]), np.array([8.0, -4.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ at))
        slope = x.T @ (ones - every * p) - (at - start)
        at = at + np.linalg.solve((x * (every * p * (1 - p))[:, None]).T @ x + np.eye(2), slope).clip(-4, 4)
    model.slope, model.offset = max(0.0, float(at[0])), float(at[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (probability of being toxic), ``predicted`` (1 from 0.5) and the evidence:
    ``neighbours`` (ids of the nearest examples) and ``closeness`` (their cosines).

    Columns of these names are replaced. The whole text counts; null counts as empty, and a text
    without a telling term is scored as such examples are labelled.
    """
    docs = docs.drop(*ADDED)
    kept, text_at = docs.columns, docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at, texts in text_blocks(batch.column(text_at)):
                score, near, cosine = np.zeros(len(texts)), np.zeros((len(texts), 0), np.int64), np.zeros((len(texts), 0))
                if model.examples:
                    cosine, who = model.nearest(texts.to_pylist())
                    score, near = model.score(model.votes(cosine, who)), model.doc_ids[who]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(texts)).columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                     pa.array(list(near), pa.list_(pa.int64())), pa.array(list(cosine), pa.list_(pa.float64()))],
                    names=[*kept, *ADDED])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(read, schema + "".join(f", {n} {t}" for n, t in ADDED.items()))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without those that are more likely than not to be labelled toxic, columns as given."""
    return with_given_columns(docs, ADDED, lambda docs: score_toxicity(docs, model).filter("predicted = 0"))


def held_out(id_column: str = "doc_id"):
    """A fifth of the documents, by a checksum of their id, from which no label is learnt."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def labelled_documents(spark: SparkSession, folder: str, docs: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> DataFrame:
    """``doc_id, text, toxic, weight`` of at most about ``per_label`` labelled documents of each label, chosen by a
    hash of the id before any text is read. An id that is labelled more than once counts once, with its highest label."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out()).filter("toxic is not null")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    weight = F.lit(1.0)
    for label, n in labels.groupBy("toxic").count().collect():
        weight = F.when(F.col("toxic") == label, max(1.0, n / per_label)).otherwise(weight)
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) * F.col("weight") < 1 << 30
    return docs.select("doc_id", "text").join(F.broadcast(labels.withColumn("weight", weight).filter(chosen)), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the labelled examples that speak for the score."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(labelled_documents(spark, folder, docs)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "neighbours", "closeness")
