"""Failure precursors: how each sensor behaves in the readings that lead up to a
failure of each component, relative to the machine's normal level.

For every reading the job asks, per component, whether that component fails within
the next ``lead`` readings of the same machine (a growing row frame over blocks with
a halo, as in :mod:`fleetcast.operators.features`). Readings are standardised with
their machine's mean and sample deviation (a small per-machine table), and the
standardised values are averaged over the lead-up readings of each component. A
sensor whose mean z-score departs from 0 before a component's failures is an early
warning for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators.series import BLOCK_ROWS, with_blocks
from fleetcast.plans.runtime import small_table

LEAD = 48
COMPONENTS = ["comp1", "comp2", "comp3", "comp4"]


def failure_precursors(series: DataFrame, lead: int = LEAD,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """component, sensor, failures (failure readings of the component), readings (lead-up
    readings with the sensor present) and mean_z (their mean standardised value)."""
    base = series.select("machineid", "tick", *schemas.SENSORS, *schemas.FAILURE_FLAGS)
    stats = small_table(base.groupBy("machineid").agg(
        *[F.avg(s).alias(f"_{s}_mean") for s in schemas.SENSORS],
        *[F.stddev_samp(s).alias(f"_{s}_std") for s in schemas.SENSORS]))
    blocks = with_blocks(base, "tick", 0, lead, block_rows)
    w = Window.partitionBy("machineid", "_block").orderBy("tick")
    ahead = w.rowsBetween(Window.unboundedPreceding, lead)
    t = F.col("tick")
    flagged = blocks.withColumns({
        f"_before{k}": F.coalesce(
            F.max(F.when(F.col(f"failure{k}") == 1, t)).over(ahead) > t, F.lit(False))
        for k in range(1, 5)}).where(F.col("_home"))
    z = flagged.join(stats, "machineid").select(
        *[F.col(f"_before{k}") for k in range(1, 5)],
        *[F.when(F.col(f"_{s}_std") > 0,
                 (F.col(s) - F.col(f"_{s}_mean")) / F.col(f"_{s}_std")).alias(s)
          for s in schemas.SENSORS])
    cells = F.array(*[
        F.struct(F.lit(c).alias("component"), F.lit(s).alias("sensor"),
                 F.when(F.col(f"_before{k}"), F.col(s)).alias("z"))
        for k, c in enumerate(COMPONENTS, start=1) for s in schemas.SENSORS])
    lead_up = z.select(F.inline(cells)).groupBy("component", "sensor").agg(
        F.count("z").alias("readings"), F.avg("z").alias("mean_z"))
    failures = base.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("component"), F.col(f"failure{k}").alias("f"))
        for k, c in enumerate(COMPONENTS, start=1)]))).groupBy("component").agg(
        F.count(F.when(F.col("f") == 1, 1)).alias("failures"))
    return lead_up.join(failures, "component").select(
        "component", "sensor", "failures", "readings", "mean_z")


def _precursors_sql(lead: int = LEAD) -> str:
    from fleetcast.operators.features import MACHINE_SERIES_SQL
    sensors = schemas.SENSORS
    stats = ", ".join(f"avg({s}) AS m_{s}, stddev_samp({s}) AS s_{s}" for s in sensors)
    before = ", ".join(
        f"coalesce(max(CASE WHEN failure{k} = 1 THEN tick END) OVER (PARTITION BY machineid "
        f"ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND {lead} FOLLOWING) > tick, false)"
        f" AS b{k}" for k in range(1, 5))
    zs = ", ".join(f"CASE WHEN s_{s} > 0 THEN ({s} - m_{s}) / s_{s} END AS z_{s}" for s in sensors)
    cells = " UNION ALL ".join(
        f"SELECT '{c}' AS component, '{s}' AS sensor, CASE WHEN b{k} THEN z_{s} END AS z FROM z"
        for k, c in enumerate(COMPONENTS, start=1) for s in sensors)
    fails = " UNION ALL ".join(
        f"SELECT '{c}' AS component, count(CASE WHEN failure{k} = 1 THEN 1 END) AS failures "
        f"FROM series" for k, c in enumerate(COMPONENTS, start=1))
    return f"""
WITH series AS ({MACHINE_SERIES_SQL}),
st AS (SELECT machineid, {stats} FROM series GROUP BY machineid),
f AS (SELECT *, {before} FROM series),
z AS (SELECT b1, b2, b3, b4, {zs} FROM f JOIN st USING (machineid)),
c AS ({cells}),
fl AS ({fails})
SELECT c.component, c.sensor, fl.failures, count(c.z) AS readings, avg(c.z) AS mean_z
FROM c JOIN fl ON c.component = fl.component
GROUP BY c.component, c.sensor, fl.failures
"""


# Reference SQL (DuckDB, over the raw tables): failure precursors.
FAILURE_PRECURSORS_SQL = _precursors_sql()
