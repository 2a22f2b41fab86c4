"""Data-quality audits of the raw logs.

* :func:`lost_event_audit` accounts for every event row that raises no flag in the
  machine log, with the first reason that applies.
* :func:`telemetry_quality` measures per machine how dirty its raw readings are.

Both are chains of grouped aggregates whose first keys include the reading time, so
a machine with a huge share of rows is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators.machine_log import (ERROR_CATEGORIES, FAILURE_CATEGORIES,
                                             SERVICE_CATEGORIES)


def _roster_ids(machines: DataFrame) -> DataFrame:
    return machines.select("machineid").distinct().withColumn("_known", F.lit(True))


def lost_event_audit(telemetry: DataFrame, machines: DataFrame, errors: DataFrame,
                     maint: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per distinct lost (source, machineid, datetime, category) with its
    reason ('category', 'unknown_machine' or 'no_reading') and the number of event
    rows it stands for."""
    def side(df, column, valid, source):
        return df.select(F.lit(source).alias("source"), "machineid", "datetime",
                         F.col(column).alias("category"),
                         F.coalesce(F.col(column).isin(valid), F.lit(False)).alias("_valid"))

    events = (side(errors, "errorid", ERROR_CATEGORIES, "errors")
              .unionByName(side(maint, "comp", SERVICE_CATEGORIES, "maint"))
              .unionByName(side(failures, "failure", FAILURE_CATEGORIES, "failures")))
    grouped = events.groupBy("source", "machineid", "datetime", "category").agg(
        F.count(F.lit(1)).alias("events"), F.max("_valid").alias("_valid"))
    readings = telemetry.select("machineid", "datetime").distinct().withColumn(
        "_reading", F.lit(True))
    joined = (grouped.join(_roster_ids(machines), "machineid", "left")
              .join(readings, ["machineid", "datetime"], "left"))
    reason = (F.when(~F.col("_valid"), F.lit("category"))
               .when(F.col("_known").isNull(), F.lit("unknown_machine"))
               .when(F.col("_reading").isNull(), F.lit("no_reading")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source", "machineid", "datetime", "category", "reason", "events"))


def telemetry_quality(telemetry: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine in the telemetry: rows, distinct rows, repeats, times with two or
    more distinct rows, null sensor cells, first and last time, roster membership."""
    nulls = sum(F.col(s).isNull().cast("long") for s in schemas.SENSORS)
    exact = telemetry.groupBy(*schemas.TELEMETRY.fieldNames()).agg(
        F.count(F.lit(1)).alias("_c"), F.first(nulls).alias("_nulls"))
    per_time = exact.groupBy("machineid", "datetime").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col("_c") * F.col("_nulls")).alias("_null_cells"))
    per_machine = per_time.groupBy("machineid").agg(
        F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct_rows"),
        F.count(F.when(F.col("_distinct") >= 2, 1)).alias("conflicting_times"),
        F.sum("_null_cells").alias("null_readings"),
        F.min("datetime").alias("first_datetime"), F.max("datetime").alias("last_datetime"))
    out = per_machine.join(_roster_ids(machines), "machineid", "left")
    return out.select(
        "machineid", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("conflicting_times").cast("long"), F.col("null_readings").cast("long"),
        "first_datetime", "last_datetime",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


def _sql():
    def side(table, column, values, source):
        listed = ", ".join(f"'{v}'" for v in values)
        return (f"SELECT '{source}' AS source, machineid, datetime, {column} AS category, "
                f"coalesce({column} IN ({listed}), false) AS valid FROM {table}")
    events = " UNION ALL ".join([
        side("errors", "errorid", ERROR_CATEGORIES, "errors"),
        side("maint", "comp", SERVICE_CATEGORIES, "maint"),
        side("failures", "failure", FAILURE_CATEGORIES, "failures")])
    lost = f"""
WITH e AS ({events}),
g AS (SELECT source, machineid, datetime, category, count(*) AS events, bool_or(valid) AS valid
      FROM e GROUP BY ALL),
r AS (SELECT *, CASE WHEN NOT valid THEN 'category'
                     WHEN machineid NOT IN (SELECT machineid FROM machines) THEN 'unknown_machine'
                     WHEN NOT EXISTS (SELECT 1 FROM telemetry t WHERE t.machineid = g.machineid
                                      AND t.datetime = g.datetime) THEN 'no_reading' END AS reason
      FROM g)
SELECT source, machineid, datetime, category, reason, events FROM r WHERE reason IS NOT NULL"""
    nulls = " + ".join(f"({s} IS NULL)::BIGINT" for s in schemas.SENSORS)
    quality = f"""
WITH x AS (SELECT machineid, datetime, volt, rotate, pressure, vibration, count(*) AS c,
                  any_value({nulls}) AS nulls
           FROM telemetry GROUP BY ALL),
t AS (SELECT machineid, datetime, sum(c) AS rows, count(*) AS distinct_rows,
             sum(c * nulls) AS null_cells FROM x GROUP BY machineid, datetime)
SELECT machineid, sum(rows)::BIGINT AS rows, sum(distinct_rows)::BIGINT AS distinct_rows,
       (sum(rows) - sum(distinct_rows))::BIGINT AS repeated_rows,
       count(CASE WHEN distinct_rows >= 2 THEN 1 END) AS conflicting_times,
       sum(null_cells)::BIGINT AS null_readings, min(datetime) AS first_datetime,
       max(datetime) AS last_datetime,
       machineid IN (SELECT machineid FROM machines) AS known
FROM t GROUP BY machineid"""
    return lost, quality


LOST_EVENT_AUDIT_SQL, TELEMETRY_QUALITY_SQL = _sql()
