"""Session-level helpers: the shared scratch folder, materialised tables and size-checked
broadcasts.

Intermediate tables are written under the folder that the cluster names in
``spark.checkpoint.dir``, so that a lost executor never loses them and a long
lineage is cut. A session without that setting gets a fresh private folder only
when Spark runs in local mode.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest number of rows that a small side may have to be broadcast to every task.
BROADCAST_ROWS = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; it holds intermediate "
                "tables and streaming checkpoints")
        folder = tempfile.mkdtemp(prefix="fleetcast-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier run has used, below the shared folder."""
    return f"{shared_folder(spark)}/fleetcast-{uuid.uuid4().hex}/{name}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage (nothing upstream is recomputed by later actions or
    after an executor loss) and lets later scans prune columns and push filters.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged
    (then the join shuffles and adaptive execution picks its strategy).

    The count is an action, so pass only a cheap or materialised table.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.info("side of %s rows is too large to broadcast", n)
    return df


def small_table(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Compute a small derived table once and return it ready to join: cached and
    broadcast when it holds at most ``max_rows`` rows, otherwise written below the
    shared folder (so it is never recomputed) for a shuffle join.

    The cache only saves recomputation; a lost block is rebuilt from the lineage.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = cached.count()
    if n <= max_rows:
        return F.broadcast(cached)
    log.info("side of %s rows is too large to broadcast", n)
    written = materialize(cached, "side")
    cached.unpersist()
    return written


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def refuse_old_output(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Stop a stream that starts anew over the output of an earlier one. Batches are numbered by the
    checkpoint, so a new one would replace some of the old batches and leave others."""
    if path_exists(spark, output) and not path_exists(spark, checkpoint):
        raise ValueError(f"{output} holds the output of another checkpoint; give a new folder")
