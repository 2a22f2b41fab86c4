"""From raw documents to token ids: the stages that turn a crawl into training data.

``run(spark, folder)`` drops toxic documents, exact copies and near copies, mixes the sources to their target
weights and encodes what is left. Each stage is written to the shared folder before the next one starts, so
a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.llm import exact_dedup, mixing, pieces, set_join, toxicity
from fleetcast.plans.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely than not to be labelled toxic go."""
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(toxicity.labelled_documents(spark, folder, docs)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts stays: five-word shingles, similarity 0.8 or more."""
    return set_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    return mixing.repeat_to_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its id and source."""
    return pieces.encode_texts(docs.select("doc_id", "source", "text"), keep_ids=True).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
