"""Alarms and failures by machine and day, to see what an alarm threshold would have brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators.scoring import SCORE_TRAINING_SET_SQL, THRESHOLD


def fleet_alarm_timeline(series: DataFrame, scored: DataFrame, threshold: float = THRESHOLD,
                         lookahead: int = schemas.LOOKAHEAD) -> DataFrame:
    """Per machine and day with scored rows: readings, alarms and the different failures within reach of the day.

    A day's rows have consecutive ticks, and so has a failure, which two readings of one time may share. The failures
    within reach are therefore those that begin by the day's last reach less those that end before the day. Both
    are running counts over the failures and days of a machine; no reading is paired with a failure.
    """
    rows = scored.join(series.select("machineid", "tick", F.to_date("datetime").alias("day")), ["machineid", "tick"])
    alarm = F.col("prediction") > threshold
    days = rows.groupBy("machineid", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.count("prediction").alias("scored"), F.count(F.when(alarm, 1)).alias("alarms"),
        F.min("tick").alias("first"), (F.max("tick") + lookahead).alias("last"))
    failed = [F.when(F.col(f) == 1, F.lit(f)) for f in schemas.FAILURE_FLAGS]
    failures = (series.select("machineid", "datetime", "tick", F.explode(F.array_compact(F.array(*failed))).alias("component"))
                .groupBy("machineid", "datetime", "component").agg(F.min("tick").alias("begin"), F.max("tick").alias("end")))

    def point(at, begun=0, ended=0, day=None, asks=None):
        return F.struct(F.col(at).alias("at") if isinstance(at, str) else at.alias("at"), F.lit(begun).alias("begun"),
                        F.lit(ended).alias("ended"), (F.col(day) if day else F.lit(None).cast("date")).alias("day"),
                        F.lit(asks).cast("string").alias("asks"))

    # A failure that ends on the day's first tick is in reach, so ends are asked for up to the tick before.
    points = failures.select("machineid", F.inline(F.array(point("begin", begun=1), point("end", ended=1)))).union(
        days.select("machineid", F.inline(F.array(point("last", day="day", asks="begun"),
                                                  point(F.col("first") - 1, day="day", asks="ended")))))
    upto = Window.partitionBy("machineid").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    counted = points.select("machineid", "day", "asks", F.sum("begun").over(upto).alias("begun"), F.sum("ended").over(upto).alias("ended"))
    followed = counted.where("day IS NOT NULL").groupBy("machineid", "day").agg(
        (F.sum(F.when(F.col("asks") == "begun", F.col("begun")).otherwise(0))
         - F.sum(F.when(F.col("asks") == "ended", F.col("ended")).otherwise(0))).alias("failures_followed"))
    return days.join(followed, ["machineid", "day"]).select(
        "machineid", "day", "readings", "scored", "alarms",
        F.try_divide("alarms", "scored").alias("alarm_share"), "failures_followed")


def _timeline_sql() -> str:
    from fleetcast.operators.features import _series_sql
    failures = " UNION ".join(f"SELECT machineid, datetime, tick, '{f}' AS component FROM series WHERE {f} = 1"
                              for f in schemas.FAILURE_FLAGS)
    return f"""
WITH {_series_sql()},
r AS (SELECT s.*, series.datetime::DATE AS day FROM ({SCORE_TRAINING_SET_SQL}) s JOIN series USING (machineid, tick)),
f AS ({failures}),
n AS (SELECT r.machineid, r.day, count(DISTINCT (f.datetime, f.component)) AS n FROM r JOIN f
      ON f.machineid = r.machineid AND f.tick BETWEEN r.tick AND r.tick + {schemas.LOOKAHEAD} GROUP BY r.machineid, r.day)
SELECT r.machineid, r.day, count(*) AS readings, count(prediction) AS scored, count(*) FILTER (prediction > {THRESHOLD}) AS alarms,
       count(*) FILTER (prediction > {THRESHOLD}) / nullif(count(prediction), 0) AS alarm_share, coalesce(any_value(n.n), 0) AS failures_followed
FROM r LEFT JOIN n ON n.machineid = r.machineid AND n.day = r.day GROUP BY r.machineid, r.day
"""


# Reference SQL (DuckDB, over the raw tables and model_nodes): every reading paired with the failures in its reach.
FLEET_ALARM_TIMELINE_SQL = _timeline_sql()
