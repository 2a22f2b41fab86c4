"""Start the live scorer without its old checkpoint, after an upgrade or a loss, with no new warm-up.

The state that a machine would have after its stored messages is worked out by batch jobs, however long the history is:
no machine's messages are replayed one after the other. The stream then starts from these states.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.topic import acceptance
from fleetcast.plans.runtime import materialize
from fleetcast.streaming import state as st


def machine_states(records: DataFrame) -> DataFrame:
    """Each machine's state, as :data:`fleetcast.streaming.state.STATE`, after all of its decoded ``records``: its last
    readings, the number of accepted records, and how long ago each event was."""
    accepted = materialize(acceptance(records).where("accepted").select(
        "machine", F.unix_micros("instant").alias("us"), "number", "tick", *st.SENSORS, *st.FLAGS), "accepted")
    events = [F.max(F.when(F.col(f), F.col("number"))).alias(f) for f in st.FLAGS]
    totals = accepted.groupBy("machine").agg(F.max("us").alias("last_us"), F.max("number").alias("accepted"),
                                             F.min_by("tick", "number").alias("_first"), *events)
    newest = Window.partitionBy("machine").orderBy(F.desc("number"))
    last = accepted.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= st.KEEP)
    readings = last.groupBy("machine").agg(F.sort_array(F.collect_list(F.struct("number", *st.SENSORS))).alias("_r"))
    since = [F.coalesce(F.col("accepted") - F.col(f) + 1, F.col("_first") + F.col("accepted") - 1).alias(f) for f in st.FLAGS]
    return materialize(totals.join(readings, "machine").select(
        "machine", "last_us", "accepted", *[F.col("_r")[s].alias(s) for s in st.SENSORS], *since), "states")


def half_published(topic: DataFrame) -> datetime | None:
    """The earliest time by which at least half of the messages were published; None without messages."""
    minutes = topic.groupBy(F.date_trunc("minute", "published_at").alias("at")).count().orderBy("at").collect()
    left = (sum(r["count"] for r in minutes) + 1) // 2
    for minute, n in minutes:
        if n < left:
            left -= n
            continue
        times = topic.where(F.date_trunc("minute", "published_at") == F.lit(minute)).groupBy("published_at").count()
        for time, n in times.orderBy("published_at").toLocalIterator():
            left -= n
            if left <= 0:
                return time
    return None
