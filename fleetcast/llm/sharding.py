"""Random shards of a corpus by a two-pass external shuffle.

The first pass scatters the rows by a seeded hash over buckets that fit in memory; the second
shuffles each bucket with the Fisher-Yates method and writes it. One bucket after the other
gives a random order of the whole corpus, which is cut into shards whose numbers of rows
differ by one at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import read_documents
from fleetcast.plans.runtime import scratch_path

BUCKET_BYTES = 16 << 20


def fisher_yates(n: int, seed: list[int]) -> np.ndarray:
    """A random order of 0 to n - 1: each place from the last swaps with one at or before it."""
    order = np.arange(n)
    others = np.random.default_rng(seed).integers(0, np.arange(n, 0, -1))
    for i, j in zip(range(n - 1, -1, -1), others.tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def assign_shards(docs: DataFrame, shards: int, seed: int = 11,
                  bucket_bytes: int = BUCKET_BYTES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Each row's place in random shards.

    Adds ``shard`` (from 0) and ``slot`` (place in the shard, from 0, without gaps); columns of
    these names are replaced. Rows are scattered by their id and text, so only fully repeated
    rows share a bucket for sure. Texts may be null. The same rows and seed give the same
    shards, whatever the cluster. Without rows, the table is empty.
    """
    docs = docs.drop("shard", "slot", "_bucket", "_start")
    scattered = docs.withColumn("_where", F.xxhash64(F.lit(seed), id_column, F.length(text_column)))
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 1
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, math.ceil(total / bucket_bytes))
    scattered = scattered.withColumn("_bucket", F.pmod("_where", F.lit(buckets))).drop("_where")
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (scattered.groupBy("_bucket").agg(F.count("*").alias("n"))
              .select("_bucket", F.struct("n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")).alias("_start")))

    @F.pandas_udf("long")
    def shuffled(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        """The new place of each row in its bucket."""
        held, places = None, None
        for bucket, n, number in columns:
            found = np.empty(len(bucket), np.int64)
            for b, at in bucket.groupby(bucket).indices.items():
                if b != held:
                    held, places = b, np.argsort(fisher_yates(int(n.iloc[at[0]]), [seed, int(b)]))
                found[at] = places[number.to_numpy()[at]]
            yield pd.Series(found)

    # Only numbers go through Python; the texts stay where Spark sorts and writes them.
    in_bucket = Window.partitionBy("_bucket").orderBy(F.asc_nulls_last(id_column), F.asc_nulls_last(text_column))
    return (scattered.join(F.broadcast(starts), "_bucket")
            .withColumn("slot", F.row_number().over(in_bucket) - 1)
            .withColumn("slot", F.col("_start.first") + shuffled("_bucket", "_start.n", "slot"))
            .withColumn("shard", F.expr(f"int(slot * {shards} div {max(1, rows)})"))
            .withColumn("slot", F.expr(f"slot - (shard * {rows}L + {shards - 1}) div {shards}"))
            .select(*docs.columns, "shard", "slot"))


def write_shards(docs: DataFrame, shards: int, path: str, seed: int = 11,
                 bucket_bytes: int = BUCKET_BYTES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Write ``docs`` as Parquet below ``path``, a folder per shard, and return the table, placed as by
    :func:`assign_shards`."""
    placed = assign_shards(docs, shards, seed, bucket_bytes, id_column, text_column)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen random shards of all documents, with each text's size and checksum as read back
    from the shards."""
    docs = read_documents(spark, folder)
    written = write_shards(docs, 16, scratch_path(spark, "shards"))
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
