"""A status table with each machine's latest scored record, kept current by the
prediction stream.

Every micro-batch merges its newest row per machine into the previous version of
the table and writes the merged table as a new version folder (``epoch=<n>``). A
machine's row only moves forward in time, so replays after a restart never regress
it. The table holds one row per machine, so a merge costs the fleet size, not the
stream's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetcast import schemas
from fleetcast.plans.runtime import path_exists, refuse_old_output

COLUMNS = ["machine", "instant", "tick", *schemas.RECORD_SENSORS, "prediction"]


def newest_per_machine(rows: DataFrame) -> DataFrame:
    """The row with the greatest instant of each machine."""
    return (rows.groupBy("machine")
            .agg(F.max_by(F.struct(*COLUMNS), F.col("instant")).alias("r"))
            .select("r.*"))


def start_status_job(scored: DataFrame, table: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Upsert each batch's newest row per machine into the status table."""
    refuse_old_output(scored.sparkSession, checkpoint, table)

    def upsert(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        fresh = newest_per_machine(batch.select(*COLUMNS))
        previous = f"{table}/epoch={epoch - 1}"
        if epoch > 0 and path_exists(spark, previous):
            fresh = newest_per_machine(spark.read.parquet(previous).unionByName(fresh))
        fresh.write.mode("overwrite").parquet(f"{table}/epoch={epoch}")

    writer = scored.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="4 seconds")
    return writer.start()


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """The current version of the status table."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], "machine string, instant timestamp, tick bigint, "
                                         "volt double, pressure double, rotate double, "
                                         "vibration double, prediction double")
    versions = spark.read.parquet(table)
    latest = versions.agg(F.max("epoch")).first()[0]
    return spark.read.parquet(f"{table}/epoch={latest}").select(*COLUMNS)
