"""How long components last in service, from the maintenance and failure logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPONENTS = ["comp1", "comp2", "comp3", "comp4"]


def component_lives(readings: DataFrame, maint: DataFrame, failures: DataFrame) -> DataFrame:
    """Each component's time in service between two replacements: component, machineid, hours, failed.

    A machine is watched from its first to its last reading. A replacement or failure ends a life and starts
    the next; what is still running at the last reading, or was replaced in time, has ``failed`` 0.
    Categories match exactly, repeated events count once, and lives without length are left out.
    """
    watched = readings.groupBy("machineid").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    events = (maint.select("machineid", "datetime", F.col("comp").alias("component"), F.lit(0).alias("failed"))
              .union(failures.select("machineid", "datetime", "failure", F.lit(1)))
              .filter(F.col("component").isin(COMPONENTS))
              .join(watched, "machineid").filter("datetime BETWEEN first AND last").drop("first", "last"))
    ends = watched.select("machineid", F.explode(F.array("first", "last")).alias("datetime"),
                          F.array(*map(F.lit, COMPONENTS)).alias("all"))
    ends = ends.select("machineid", "datetime", F.explode("all").alias("component"), F.lit(0).alias("failed"))
    cuts = events.union(ends.select(events.columns)).groupBy("component", "machineid", "datetime").agg(
        F.max("failed").alias("failed"))
    before = F.lag("datetime").over(Window.partitionBy("component", "machineid").orderBy("datetime"))
    return (cuts.withColumn("length", F.col("datetime") - before).filter("length IS NOT NULL")
            .select("component", "machineid", "failed",
                    F.expr("24L * extract(DAY FROM length) + extract(HOUR FROM length)").alias("hours")))


def component_survival(lives: DataFrame) -> DataFrame:
    """Share of each component still working after so many hours (product-limit estimate).

    One row per component and hours at which a life failed: component, hours, at_risk, failed, survival.
    Lives are counted per hour first, so the running values see one row per hour of service at most.
    """
    by_hours = lives.groupBy("component", "hours").agg(F.count("*").alias("lives"),
                                                       F.sum("failed").cast("long").alias("failed"))
    in_order = Window.partitionBy("component").orderBy("hours")
    left = F.sum("lives").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return (by_hours.withColumn("at_risk", left)
            .withColumn("survival", F.product(1 - F.col("failed") / F.col("at_risk")).over(upto))
            .filter("failed > 0").select("component", "hours", "at_risk", "failed", "survival"))


# Reference SQL (DuckDB, over the raw tables): survival from each pair of lives and hours.
COMPONENT_SURVIVAL_SQL = """
WITH w AS (SELECT machineid, min(datetime) AS a, max(datetime) AS b FROM telemetry
           WHERE machineid IN (SELECT machineid FROM machines) GROUP BY machineid),
c AS (SELECT unnest(['comp1', 'comp2', 'comp3', 'comp4']) AS component),
cut AS (SELECT component, machineid, a AS t FROM w, c UNION SELECT component, machineid, b FROM w, c
        UNION SELECT comp, machineid, datetime FROM maint JOIN w USING (machineid) JOIN c ON comp = component
              WHERE datetime BETWEEN a AND b
        UNION SELECT failure, machineid, datetime FROM failures JOIN w USING (machineid) JOIN c ON failure = component
              WHERE datetime BETWEEN a AND b),
life AS (SELECT component, machineid, t, lag(t) OVER (PARTITION BY component, machineid ORDER BY t) AS s FROM cut),
h AS (SELECT component, (epoch_us(t) - epoch_us(s)) // 3600000000 AS hours,
             EXISTS (SELECT 1 FROM failures f WHERE f.machineid = life.machineid AND f.datetime = t
                     AND f.failure = component) AS failed
      FROM life WHERE s IS NOT NULL),
r AS (SELECT component, hours, count(*) FILTER (failed) AS failed,
             (SELECT count(*) FROM h AS o WHERE o.component = h.component AND o.hours >= h.hours) AS at_risk
      FROM h GROUP BY component, hours)
SELECT component, hours, at_risk, failed,
       (SELECT product(1 - p.failed / p.at_risk) FROM r AS p
        WHERE p.component = r.component AND p.hours <= r.hours) AS survival
FROM r WHERE failed > 0
"""
