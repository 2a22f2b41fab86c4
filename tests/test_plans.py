"""Plan shape of the feature pass: one shuffle, no Python, pruned scans."""

from __future__ import annotations

from fleetcast.operators import features as feat
from fleetcast.plans import jobs
from fleetcast.plans.runtime import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_features_shuffle_once_without_python(spark, sf001):
    series = materialize(jobs.machine_series(spark, sf001))
    plan = _plan(feat.training_set(series))
    assert plan.count("Exchange hashpartitioning") == 1
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.known_machine_telemetry(spark, sf001).select("machineid"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    telemetry = [s for s in scans if "telemetry.parquet" in s]
    assert telemetry and all("volt" not in s for s in telemetry)


def test_rolling_statistics_number_rows_without_flags(spark, sf001, monkeypatch):
    numbered = []
    real = feat.machine_series
    monkeypatch.setattr(feat, "machine_series", lambda log: numbered.append(log.columns) or real(log))
    jobs.rolling_sensor_stats(spark, sf001)
    assert [sorted(c) for c in numbered] == [["datetime", "machineid", "pressure", "rotate", "vibration", "volt"]]


def test_alarm_timeline_writes_no_features(spark, sf001, monkeypatch):
    written = []
    monkeypatch.setattr(jobs, "materialize", lambda df, name: written.append(df.columns) or materialize(df, name))
    jobs.fleet_alarm_timeline(spark, sf001)
    assert written and not any("volt_mean12" in columns for columns in written)
