"""Exact deduplication of texts through an extendible-hash index on shared files.

Texts are equal when they are identical after every run of ASCII white space becomes one
space. The index maps the 64-bit hash of each different text to a bucket. A directory over the
leading hash bits doubles wherever a bucket would be overfull, so buckets stay within their
capacity however many texts there are. Owner tasks each take whole keys: copies are compared
byte for byte and different texts with one hash are chained under it. Copies are folded
before they are shuffled, so a text that a third of all rows share costs its owner one row per
upstream task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import read_documents, with_given_columns
from fleetcast.plans.runtime import materialize

# Different texts that one bucket of the index may hold.
BUCKET_CAPACITY = 50_000

# Deepest directory: 2 ** 20 cells.
MAX_DEPTH = 20


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty. The pattern
    leaves out runs that are one space already, which are nearly all of them."""
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def cell_of(hash_column: str, depth: int) -> Column:
    """The leading ``depth`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(hash_column, 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """The directory of an extendible-hash index over ``keys.hash``, and its depth.

    The directory has one row per used cell (the hash's leading bits, as many as the
    directory is deep) with the cell's ``bucket`` and that bucket's own ``bucket_depth``. A bucket's
    number is its leading bits behind a 1.
    A cell belongs to the largest of its enclosing buckets that holds at most ``capacity``
    keys: the state that repeated splitting of overfull buckets ends in. It has at most
    2 ** ``MAX_DEPTH`` rows. No keys give no rows.
    """
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, keys.count()) / capacity)) + 1))
    while True:
        cells = keys.groupBy(cell_of("hash", depth).alias("cell")).agg(F.count("*").alias("n"))
        if depth == MAX_DEPTH or cells.filter(F.col("n") > capacity).isEmpty():
            break
        depth += 1  # the directory doubles
    enclosing = (cells.withColumn("bucket_depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
                 .withColumn("bucket", F.expr(f"shiftleft(1L, bucket_depth) + shiftright(cell, {depth} - bucket_depth)"))
                 .withColumn("held", F.sum("n").over(Window.partitionBy("bucket_depth", "bucket"))))
    fits = enclosing.filter((F.col("held") <= capacity) | (F.col("bucket_depth") == depth))
    directory = (fits.groupBy("cell")
                 .agg(F.min(F.struct("bucket_depth", "bucket")).alias("b")).select("cell", "b.*"))
    return directory, depth


# Columns that marking adds to the documents.
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The index of ``docs``' different texts, written to the shared folder in key order.

    One row per different text: ``bucket``, ``hash``, ``chain`` (its place among the texts
    with that hash, from 1), ``text_sha256``, ``keep_id`` (smallest id of its rows) and
    ``group_size``.
    """
    text = normalized(F.col(text_column))
    compared = (docs.select(F.col(id_column).alias("id"), text.alias("body"))
                .groupBy(F.xxhash64("body").alias("hash"), "body")
                .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
                .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    entries = materialize(compared, "entries")
    directory, depth = bucket_directory(entries, capacity)
    in_hash = Window.partitionBy("bucket", "hash").orderBy("keep_id", "text_sha256")
    index = (entries.withColumn("cell", cell_of("hash", depth))
             .join(F.broadcast(directory), "cell")
             .repartitionByRange("bucket", "hash")
             .withColumn("chain", F.row_number().over(in_hash))
             .select("bucket", "hash", "chain", "text_sha256", "keep_id", "group_size"))
    return materialize(index, "index")


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Adds ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text) in front of ``docs``' own columns, of which those
    with one of these names are replaced. Null and empty texts form one group. Rows that
    repeat an id are all kept or all dropped, as they can't be told apart by it; a null id is
    kept only where its whole group has none.
    """
    index = build_index(docs, id_column, text_column, capacity)
    body = normalized(F.col(text_column))
    own = docs.select(F.xxhash64(body).alias("_hash"), F.sha2(body, 256).alias("_sha"),
                      *[c for c in docs.columns if c not in ADDED])
    found = index.select(F.col("hash").alias("_hash"), F.col("text_sha256").alias("_sha"),
                         "keep_id", "group_size")
    return (own.join(found, ["_hash", "_sha"])
            .select(*[c for c in own.columns if c not in ("_hash", "_sha")], "keep_id", "group_size",
                    F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("_sha").alias("text_sha256")))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row (the smallest id) of each group of equal texts, columns as given."""
    return with_given_columns(docs, ADDED, lambda docs: mark_copies(docs, id_column, text_column).filter("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the copy that stays, for a report of exact duplicates."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
