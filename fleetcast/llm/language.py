"""Languages of a text as a mixture: which ones it holds, and how much of each.

A text is read in short stretches. Each language's likelihood of a stretch comes from the n-grams in
it; expectation-maximisation finds the proportions under which all stretches are likeliest. It starts
with all languages and drops the rarest as long as the likelihood, less a penalty for every
language in the set, gets better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import read_documents, text_blocks, utf8_bytes

# Documents of each language that its n-gram likelihoods are learnt from, at most about.
TRAINING_DOCUMENTS = 20_000

NGRAM_CELLS = 1 << 16
STRETCH_BYTES = 48
ROUNDS = 8
UNKNOWN = "und"


def ngrams(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all byte 3-grams of the texts in lower case, a space around each text, and the
    offsets of each text's n-grams (one for every byte)."""
    empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    padded = pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    data, offsets = utf8_bytes(padded)
    wide = np.append(data, [32, 32]).astype(np.uint32)
    cells = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77) ^ wide[2:] * np.uint32(0xC2B2AE3D))
    return (cells * np.uint32(0x27D4EB2F)) >> np.uint32(16), offsets


def learn_languages(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Log-likelihood of each n-gram cell in each language, from ``labelled`` (``doc_id, text, lang``)
    without its null languages. Of a language with more than ``most`` rows, about so many are chosen by a
    hash of the id; of the others all count, so that no language is lost among the frequent ones."""
    labelled = labelled.filter("lang is not null and text is not null")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    chosen = (labelled.join(F.broadcast(totals), "lang")
              .filter(F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(1 << 30)) < F.lit(most) / F.col("n") * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for at, texts in text_blocks(batch.column(0)):
                cells, offsets = ngrams(texts)
                langs = batch.column(1)[at:at + len(texts)].dictionary_encode()
                code = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    counts[lang] = counts.get(lang, 0) + np.bincount(cells[code == i], minlength=NGRAM_CELLS)
        if counts:
            yield pa.RecordBatch.from_pydict({"lang": [*counts], "counts": [c.astype("<i8").tobytes() for c in counts.values()]})

    totals: dict[str, np.ndarray] = {}
    for r in chosen.select("text", "lang").repartition(6).mapInArrow(count, "lang string, counts binary").collect():
        totals[r.lang] = totals.get(r.lang, 0) + np.frombuffer(r.counts, "<i8")
    return {lang: np.log((c + 0.5) / (c.sum() + 0.5 * NGRAM_CELLS)).astype(np.float32)
            for lang, c in sorted(totals.items())}


def mixtures(logs: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Proportions of each language in each of ``n`` texts. ``logs`` has a row per stretch and a column per
    language; ``text`` gives the stretch's text, ascending, each at least once."""
    like = np.exp(np.clip(logs - logs.max(1, keepdims=True), -60, 0)).astype(np.float64)
    stretches = np.bincount(text, minlength=n)

    def fit(chosen: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions and penalised likelihood of the chosen texts with the allowed languages."""
        rows = np.flatnonzero(np.isin(text, chosen))
        count = stretches[chosen]
        starts, own = count.cumsum() - count, np.repeat(np.arange(len(chosen)), count)
        share = allowed / allowed.sum(1, keepdims=True)
        for _ in range(ROUNDS):
            joint = like[rows] * share[own]
            total = joint.sum(1, keepdims=True)
            share = np.add.reduceat(joint / np.maximum(total, 1e-300), starts) / count[:, None]
        fitted = np.log(np.maximum((like[rows] * share[own]).sum(1), 1e-300))
        return share, np.add.reduceat(fitted, starts) - allowed.sum(1) * (2 + np.log(count) / 2)

    left = np.arange(n)
    allowed = np.ones((n, logs.shape[1]), bool)
    share, value = fit(left, allowed)
    for _ in range(logs.shape[1] - 1):
        fewer = allowed[left]
        fewer[np.arange(len(left)), np.where(fewer, share[left], np.inf).argmin(1)] = False
        new_share, new_value = fit(left, fewer)
        better = new_value > value[left]
        left = left[better]
        if not len(left):
            break
        allowed[left], share[left], value[left] = fewer[better], new_share[better], new_value[better]
    return np.where(allowed, share, 0)


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` (the language with the largest part), ``score`` (that part, 0 to 1) and
    ``proportions`` (all languages found); replaces columns of these names.

    The whole text counts. ``lang_pred`` is ``und`` with score 0 for null, for texts without a letter, and
    for all texts if the model knows no language. Of equal parts, the first name wins.
    """
    added = {"lang_pred": "string", "score": "double", "proportions": "map<string,double>"}
    docs = docs.drop(*added)
    text_at, names = docs.columns.index("text"), [*docs.columns, *added]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = [*shared.value]
        tables = [*shared.value.values()]
        for batch in batches:
            for at, texts in text_blocks(batch.column(text_at)):
                found: list[dict[str, float]] = [{}] * len(texts)
                if languages:
                    cells, offsets = ngrams(texts)
                    sizes = -(-np.diff(offsets) // STRETCH_BYTES)
                    own = np.repeat(np.arange(len(texts)), sizes)
                    nth = np.arange(len(own)) - np.repeat(sizes.cumsum() - sizes, sizes)
                    starts = offsets[own] + nth * STRETCH_BYTES
                    logs = np.stack([np.add.reduceat(t[cells], starts) for t in tables], 1)
                    letters = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
                    found = [{languages[i]: float(row[i]) for i in np.flatnonzero(row)} if ok else {}
                             for row, ok in zip(mixtures(logs, own, len(texts)), letters)]
                best = [max(f, key=f.get) if f else UNKNOWN for f in found]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(texts)).columns, pa.array(best, pa.string()),
                     pa.array([min(1.0, f.get(b, 0.0)) for f, b in zip(found, best)], pa.float64()),
                     pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64()))], names=names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(read, schema + "".join(f", {n} {t}" for n, t in added.items()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A third of them, by a checksum of the id, is held out of the learning."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "proportions")
