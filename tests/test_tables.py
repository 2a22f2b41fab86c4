"""Raw-table readers, the stored machine log and its refresh, and series CSV files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators import machine_log as ml
from fleetcast.plans import jobs
from fleetcast.sources import tables


def _key(r):
    return tuple((v is None, v) for v in r)


def _sorted(rows):
    return sorted(rows, key=_key)


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


# Readings below are made up for the test.
TELEMETRY_CSV = """datetime,machineid,volt,rotate,pressure,vibration
2026-01-01 06:00:00,746.0,170.5,450.1,100.2,40.3
2026-01-01 07:00:00.123456,746,,450.1,100.2,40.3
2026-01-01 08:00:00,,170.5,450.1,100.2,40.3
2026-01-01 09:00:00,746.5,170.5,450.1,100.2,40.3
not a time,746,170.5,450.1,100.2,40.3
"""


def test_csv_reader_keeps_values_and_splits_bad_rows(spark):
    good, bad = tables.load_telemetry(spark, _csv(TELEMETRY_CSV), fmt="csv", bad="split")
    rows = good.orderBy("datetime").collect()
    assert [r["machineid"] for r in rows] == [746, 746]
    assert rows[1]["volt"] is None
    assert rows[1]["datetime"].microsecond == 123456
    assert bad.count() == 3


def test_csv_reader_fails_on_a_bad_key(spark):
    df = tables.load_telemetry(spark, _csv(TELEMETRY_CSV), fmt="csv")
    with pytest.raises(Exception):
        df.collect()


def test_store_only_if_absent(spark, sf001):
    log = jobs.machine_log(spark, sf001)
    path = tempfile.mkdtemp(prefix="log-") + "/machine_log"
    ml.store_machine_log(log, path)
    first = _sorted(ml.read_machine_log(spark, path).collect())
    ml.store_machine_log(log.limit(3), path)
    assert _sorted(ml.read_machine_log(spark, path).collect()) == first
    assert len(first) == log.count()


def test_refresh_equals_rebuild_and_touches_only_changed_machines(spark, odd):
    raw = tables.RawTables(spark, odd)
    tel, mach = raw.telemetry(), raw.machines()
    cutoff = tel.agg(F.expr("max(datetime) - INTERVAL 20 DAYS")).first()[0]
    early = [df.where(F.col("datetime") < F.lit(cutoff))
             for df in (tel, raw.errors(), raw.maint(), raw.failures())]
    top = mach.agg(F.max("machineid")).first()[0]
    path = tempfile.mkdtemp(prefix="refresh-") + "/machine_log"
    earlier = early[0], mach.where(F.col("machineid") != top), *early[1:]
    ml.store_machine_log(ml.build_machine_log(*earlier), path)
    ml.note_sources(*earlier, path)
    tables_now = [tel, mach, raw.errors(), raw.maint(), raw.failures()]
    changed = {r["machineid"] for r in ml.refresh_machine_log(*tables_now, path).collect()}
    assert _sorted(ml.read_machine_log(spark, path).collect()) == _sorted(ml.build_machine_log(*tables_now).collect())
    assert changed
    assert ml.refresh_machine_log(*tables_now, path).count() == 0

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet") and "_sources" not in d}

    # One late event of one machine: only that machine's rows are read and written again.
    before = files()
    reading = ml.read_machine_log(spark, path).where("error1 = 0").first()
    late = spark.createDataFrame([(reading.datetime, reading.machineid, "error1")], schemas.ERRORS)
    tables_now[2] = tables_now[2].union(late)
    assert [r[0] for r in ml.refresh_machine_log(*tables_now, path).collect()] == [reading.machineid]
    assert {os.path.basename(os.path.dirname(f)) for f in before ^ files()} == {f"machineid={reading.machineid}"}
    assert _sorted(ml.read_machine_log(spark, path).collect()) == _sorted(ml.build_machine_log(*tables_now).collect())


def test_bad_key_fails_the_load_whichever_columns_are_read(spark, tmp_path):
    rows = "select timestamp_ntz'2026-01-01' datetime, cast(null as bigint) machineid, 1D volt, 1D rotate, 1D pressure, 1D vibration"
    spark.sql(rows).write.parquet(f"{tmp_path}/t")
    table = tables.load_telemetry(spark, f"{tmp_path}/t")
    for read in (table.count, table.select("machineid").collect, table.select("volt").collect):
        with pytest.raises(Exception, match="required field"):
            read()


def test_time_range_reaches_the_scan(spark, sf001):
    table = tables.load_telemetry(spark, f"{sf001}/telemetry.parquet")
    plan = table.where("datetime >= timestamp_ntz'2026-01-02'")._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(datetime" in plan
