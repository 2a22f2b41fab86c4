"""Predictions as they would have been had every record come in time, beside those given live.

The live scorer drops records that come after newer ones. Here they take their place by instant, so they enter the
rolling statistics, and their events reset the counters. This is batch work over balanced blocks; features and
scoring are those of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators.features import series_features
from fleetcast.operators.series import BLOCK_ROWS, number_rows
from fleetcast.operators.topic import PUBLICATION
from fleetcast.plans.runtime import materialize
from fleetcast.sources.messages import FLAGS


def ordered_features(records: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The features of the live scorer over all decoded ``records``, each machine's in order of instant. Of records with
    one instant the first published counts. Records numbered 36 and up are given out."""
    first = F.min_by(F.struct("tick", *schemas.SENSORS, *[F.col(f).cast("int").alias(f) for f in FLAGS]), F.struct(*PUBLICATION))
    rows = records.groupBy("machine", "instant").agg(first.alias("r")).select("machine", "instant", "r.*")
    rows = materialize(number_rows(rows, "machine", ["instant"], "_number").withColumnRenamed("_number", "number"), "ordered")
    # Before its first event a counter goes on from the machine's first tick, not from 1.
    starts = rows.groupBy("machine").agg(
        F.min_by("tick", "number").alias("first_tick"),
        *[F.min(F.when(F.col(f) == 1, F.col("number"))).alias(f"{f}_first") for f in schemas.COUNTER_FLAGS])
    features = series_features(rows, key="machine", tick="number", lookahead=None, block_rows=block_rows)
    features = features.where(F.col("number") >= schemas.WARMUP).join(starts, "machine")
    return features.withColumns({
        f"{f}_since": F.col(f"{f}_since") + F.when(F.col("number") >= F.col(f"{f}_first"), 0).otherwise(F.col("first_tick") - 1)
        for f in schemas.COUNTER_FLAGS}).drop("first_tick", *[f"{f}_first" for f in schemas.COUNTER_FLAGS])


def compare_with_live(corrected: DataFrame, live: DataFrame) -> DataFrame:
    """Corrected predictions (``machine, instant, tick, prediction``) with those given ``live`` at the same instant."""
    given = live.select("machine", "instant", F.lit(True).alias("was_live"), F.col("prediction").alias("live_prediction"))
    return corrected.join(given, ["machine", "instant"], "left").select(
        "machine", "instant", "tick", F.coalesce("was_live", F.lit(False)).alias("was_live"), "live_prediction",
        F.col("prediction").alias("corrected_prediction"))
