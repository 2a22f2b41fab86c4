"""The denormalised machine log: readings of known machines with twelve event flags.

Plan shape, chosen for a fleet where one machine may hold a large share of all
readings: telemetry is hash-partitioned once on ``(machineid, datetime)``; the
de-duplication and the flag join both reuse that partitioning, so only the much
smaller event side is shuffled again. The roster enters as a semi-join through a
size-checked broadcast. Hashing on the pair spreads a hot machine over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.plans.runtime import materialize, path_exists, small_side, small_table

# Category values that raise a flag, per event log: (log, flag prefix, values 1..4).
FAILURE_CATEGORIES = ["comp1", "comp2", "comp3", "comp4"]
SERVICE_CATEGORIES = ["comp1", "comp2", "comp3", "comp4"]
ERROR_CATEGORIES = ["error1", "error2", "error3", "error4"]


def _events_long(errors: DataFrame, maint: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per matching event: machineid, datetime, flag name.

    Matching is exact (case and blanks count); other categories are dropped here,
    so the filters reach the Parquet scans.
    """
    def pick(df, column, values, prefix):
        return df.where(F.col(column).isin(values)).select(
            "machineid", "datetime",
            F.concat(F.lit(prefix), F.substring(F.col(column), -1, 1)).alias("flag"))

    return (pick(failures, "failure", FAILURE_CATEGORIES, "failure")
            .unionByName(pick(maint, "comp", SERVICE_CATEGORIES, "service"))
            .unionByName(pick(errors, "errorid", ERROR_CATEGORIES, "error")))


def event_flags(errors: DataFrame, maint: DataFrame, failures: DataFrame) -> DataFrame:
    """Pivot the three event logs into 0/1 flags per (machineid, datetime).

    One row per key with at least one matching event. The aggregate is partial
    (map-side) so repeated events cost nothing in the shuffle.
    """
    ev = _events_long(errors, maint, failures)
    return ev.groupBy("machineid", "datetime").agg(
        *[F.max(F.when(F.col("flag") == f, 1).otherwise(0)).cast("int").alias(f)
          for f in schemas.LOG_FLAGS])


def known_machine_telemetry(telemetry: DataFrame, machines: DataFrame) -> DataFrame:
    """Readings of machines listed in the roster; repeats kept, nothing added.

    The roster is de-duplicated to its ids and broadcast when its size allows.
    """
    ids = small_table(machines.select("machineid").distinct())
    return telemetry.join(ids, "machineid", "left_semi").select(
        *schemas.TELEMETRY.fieldNames())


def build_machine_log(telemetry: DataFrame, machines: DataFrame, errors: DataFrame,
                      maint: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per distinct reading of a known machine, with twelve 0/1 flags.

    A flag is set only by an event at exactly the reading's time; repeated events or
    roster rows never add rows.
    """
    readings = (known_machine_telemetry(telemetry, machines)
                .repartition("machineid", "datetime")
                .dropDuplicates())
    flags = event_flags(errors, maint, failures)
    joined = readings.join(flags, ["machineid", "datetime"], "left")
    return joined.select(
        *schemas.TELEMETRY.fieldNames(),
        *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in schemas.LOG_FLAGS])


def store_machine_log(log: DataFrame, path: str) -> None:
    """Store the log laid out for lookup by machine and time, only if absent.

    One folder per machine (``machineid=<id>``) so a lookup or a refresh touches only
    that machine; rows are range-partitioned on ``(machineid, datetime)`` and sorted,
    so a long series is written by several tasks as files with narrow time ranges.
    An existing table is left unchanged.
    """
    (log.repartitionByRange("machineid", "datetime")
        .sortWithinPartitions("machineid", "datetime")
        .write.mode("ignore").partitionBy("machineid").parquet(path))


def read_machine_log(spark, path: str) -> DataFrame:
    """A stored machine log with its declared column order and types."""
    return spark.read.schema(schemas.MACHINE_LOG).parquet(path).select(
        *schemas.MACHINE_LOG.fieldNames())


def source_digests(telemetry: DataFrame, machines: DataFrame, errors: DataFrame, maint: DataFrame,
                   failures: DataFrame) -> DataFrame:
    """Per machine of the roster: how many raw rows it has, and two sums of their hashes in any order. Events that set no
    flag don't count, nor do repeated roster rows."""
    events = _events_long(errors, maint, failures)
    rows = (telemetry.select("machineid", F.xxhash64(*schemas.TELEMETRY.fieldNames()).alias("_h"))
            .unionByName(events.select("machineid", F.xxhash64("machineid", "datetime", "flag").alias("_h"))))
    sums = rows.groupBy("machineid").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("_h").cast("decimal(38,0)")).alias("sum"),
                                         F.sum(F.xxhash64("_h").cast("decimal(38,0)")).alias("sum_again"))
    return sums.join(machines.select("machineid").distinct(), "machineid", "left_semi")


def _sources_version(spark, path: str) -> int:
    """The number of digests kept beside a stored log."""
    version = 0
    while path_exists(spark, f"{path}/_sources/{version}/_SUCCESS"):
        version += 1
    return version


def note_sources(telemetry: DataFrame, machines: DataFrame, errors: DataFrame, maint: DataFrame, failures: DataFrame,
                 path: str) -> None:
    """Keep a digest of the raw tables that the log stored at ``path`` was built from, for its next refresh."""
    digests = source_digests(telemetry, machines, errors, maint, failures)
    digests.write.mode("overwrite").parquet(f"{path}/_sources/{_sources_version(digests.sparkSession, path)}")


def refresh_machine_log(telemetry: DataFrame, machines: DataFrame, errors: DataFrame, maint: DataFrame,
                        failures: DataFrame, path: str) -> DataFrame:
    """Bring a stored log up to date with the current raw tables, which hold the earlier rows too, by rebuilding only the
    machines with new readings, events or roster rows.

    These are found before anything is joined, by comparing each machine's raw rows with the digest kept by the last
    refresh or by :func:`note_sources`. Without one, every machine counts as changed. The changed machines' folders are
    replaced; those of all others stay untouched. The new digest is written last, so a refresh that was cut off is
    done again. Returns the ids of the machines rewritten.
    """
    spark = telemetry.sparkSession
    tables = telemetry, machines, errors, maint, failures
    digests = materialize(source_digests(*tables), "digests")
    version = _sources_version(spark, path)
    changed = digests
    if version:
        changed = digests.join(spark.read.schema(digests.schema).parquet(f"{path}/_sources/{version - 1}"), digests.columns, "left_anti")
    changed = materialize(changed.select("machineid"), "changed_machines")
    if changed.limit(1).count() > 0:
        ids = small_side(changed)
        (build_machine_log(*[t.join(ids, "machineid", "left_semi") for t in tables])
         .repartitionByRange("machineid", "datetime")
         .sortWithinPartitions("machineid", "datetime")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("machineid").parquet(path))
        digests.write.mode("overwrite").parquet(f"{path}/_sources/{version}")
    return changed


def _flag_sql() -> tuple[str, str]:
    """Event rows and pivot columns of the reference SQL below."""
    events = " UNION ALL ".join([
        "SELECT machineid, datetime, 'failure' || right(failure, 1) AS flag FROM failures "
        "WHERE failure IN ('comp1', 'comp2', 'comp3', 'comp4')",
        "SELECT machineid, datetime, 'service' || right(comp, 1) AS flag FROM maint "
        "WHERE comp IN ('comp1', 'comp2', 'comp3', 'comp4')",
        "SELECT machineid, datetime, errorid AS flag FROM errors "
        "WHERE errorid IN ('error1', 'error2', 'error3', 'error4')",
    ])
    pivot = ", ".join(f"max(CASE WHEN flag = '{f}' THEN 1 ELSE 0 END)::INT AS {f}"
                      for f in schemas.LOG_FLAGS)
    return events, pivot


_EVENTS_SQL, _PIVOT_SQL = _flag_sql()

# Reference SQL (DuckDB, over views named after the raw tables): the event flags.
EVENT_FLAGS_SQL = f"""
SELECT machineid, datetime, {_PIVOT_SQL}
FROM ({_EVENTS_SQL}) ev
GROUP BY machineid, datetime
"""

# Reference SQL: readings of roster machines, repeats kept.
KNOWN_MACHINE_TELEMETRY_SQL = """
SELECT datetime, machineid, volt, rotate, pressure, vibration
FROM telemetry WHERE machineid IN (SELECT machineid FROM machines)
"""

# Reference SQL: the machine log (distinct known readings with twelve flags).
MACHINE_LOG_SQL = f"""
WITH known AS (
  SELECT DISTINCT datetime, machineid, volt, rotate, pressure, vibration
  FROM telemetry WHERE machineid IN (SELECT machineid FROM machines)),
fl AS ({EVENT_FLAGS_SQL})
SELECT k.datetime, k.machineid, k.volt, k.rotate, k.pressure, k.vibration,
       {", ".join(f"coalesce(fl.{f}, 0)::INT AS {f}" for f in schemas.LOG_FLAGS)}
FROM known k LEFT JOIN fl ON k.machineid = fl.machineid AND k.datetime = fl.datetime
"""
