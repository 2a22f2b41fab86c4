"""Alarms from the live predictions: one with a start and an end instead of a row per record.

An alarm is an unbroken run of a machine's predictions above the threshold. It is reported when it opens and again
whenever a batch extends or ends it; the newest report of each alarm is its current form. The open alarm of every
machine is kept in the checkpoint, so a restart goes on with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetcast import schemas
from fleetcast.operators.scoring import THRESHOLD
from fleetcast.plans.runtime import path_exists

STATE = "last_us long, started_us long, records long, peak double"
REPORT = "machine string, started_us long, ended_us long, records long, peak double"


def track_alarms(threshold: float) -> Callable:
    """State function that reports a machine's alarms. Rows that aren't newer than all before, as of a repeated batch,
    change nothing."""
    def track(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last, started, records, peak = state.get if state.exists else (None, None, 0, 0.0)
        rows = pd.concat(batches).sort_values("us", kind="stable").drop_duplicates("us")
        if last is not None:
            rows = rows[rows["us"] > last]
        if not len(rows):
            return
        us, scores = rows["us"].to_numpy(), rows["prediction"].to_numpy(float)
        above = scores > threshold
        # Runs of equal verdicts; the open alarm goes on in the first one.
        starts = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
        found = []
        for begin, end in zip(starts, np.append(starts[1:], len(us))):
            if above[begin]:
                started = us[begin] if started is None else started
                records, peak = records + end - begin, max(peak, scores[begin:end].max())
                if end == len(us):
                    found.append((started, None, records, peak))
            elif started is not None:
                found.append((started, us[begin], records, peak))
                started, records, peak = None, 0, 0.0
        state.update((int(us[-1]), None if started is None else int(started), int(records), float(peak)))
        if found:
            reports = pd.DataFrame(found, columns=["started_us", "ended_us", "records", "peak"])
            yield reports.assign(machine=key[0]).astype({"ended_us": "Int64"})[
                ["machine", "started_us", "ended_us", "records", "peak"]]
    return track


def start_alarm_job(predictions: DataFrame, output_path: str, checkpoint: str, threshold: float = THRESHOLD,
                    available_now: bool = False) -> StreamingQuery:
    """Report alarms on a stream of predictions (``machine, instant, prediction``), each machine's in order of instant."""
    scored = predictions.where("prediction IS NOT NULL").select("machine", F.unix_micros("instant").alias("us"), "prediction")
    reports = scored.groupBy("machine").applyInPandasWithState(
        track_alarms(threshold), REPORT, STATE, "append", GroupStateTimeout.NoTimeout)
    writer = reports.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 seconds")).start()


def read_predictions(spark: SparkSession, output_path: str, max_files_per_trigger: int = 200) -> DataFrame:
    """What a live scorer publishes below ``output_path``, as a stream."""
    return (spark.readStream.schema(T.StructType([*schemas.RECORD.fields, T.StructField("epoch", T.LongType())]))
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(output_path))


def read_alarms(spark: SparkSession, output_path: str) -> DataFrame:
    """Every alarm reported so far in its current form; ``ended`` is null while it is open."""
    schema = T.StructType([f for f in T._parse_datatype_string(REPORT)])
    reports = (spark.read.schema(schema).parquet(output_path) if path_exists(spark, output_path)
               else spark.createDataFrame([], schema))
    newest = F.struct(F.col("ended_us").isNotNull(), "records")
    alarms = reports.groupBy("machine", "started_us").agg(F.max_by(F.struct("ended_us", "records", "peak"), newest).alias("r"))
    return alarms.select("machine", F.timestamp_micros("started_us").alias("started"),
                         F.timestamp_micros("r.ended_us").alias("ended"), "r.records", "r.peak")
