"""Feature rules on series built in the tests: golden values, the three counter rules
against plain loops, look-ahead labels, and blocks with halos against one block."""

from __future__ import annotations

import math
import random

import pytest

from fleetcast import schemas
from fleetcast.operators import features as feat

SERIES_COLS = ["machineid", "tick", *schemas.SENSORS, *schemas.SERIES_FLAGS]


def make_series(spark, rows):
    """rows: dicts with machineid, tick and any sensors or flags (others 0 / 1.0)."""
    full = []
    for r in rows:
        full.append(tuple(
            [r["machineid"], r["tick"]]
            + [r.get(s, 1.0) for s in schemas.SENSORS]
            + [r.get(f, 0) for f in schemas.SERIES_FLAGS]))
    return spark.createDataFrame(full, schemas.SERIES)


def test_ramp_statistics_follow_feature_order(spark):
    rows = [{"machineid": 1, "tick": i, "volt": float(i), "rotate": 2.0 * i,
             "pressure": 3.0 * i, "vibration": 4.0 * i} for i in range(1, 37)]
    out = feat.series_features(make_series(spark, rows)).where("tick = 36").first()
    expected = {12: (30.5, math.sqrt(13)), 24: (24.5, math.sqrt(50)), 36: (18.5, math.sqrt(111))}
    for k, s in enumerate(schemas.SENSORS, start=1):
        for n, (mean, std) in expected.items():
            assert out[f"{s}_mean{n}"] == pytest.approx(k * mean, rel=1e-12)
            assert out[f"{s}_std{n}"] == pytest.approx(k * std, rel=1e-12)


def test_statistics_null_until_full_and_around_nulls(spark):
    rows = [{"machineid": 1, "tick": i, "volt": None if i == 20 else float(i)}
            for i in range(1, 60)]
    out = {r["tick"]: r for r in feat.series_features(make_series(spark, rows)).collect()}
    assert out[11]["volt_mean12"] is None and out[12]["volt_mean12"] is not None
    assert out[31]["volt_mean12"] is None and out[32]["volt_mean12"] is not None
    assert out[55]["volt_mean36"] is None and out[56]["volt_mean36"] is not None
    assert out[31]["rotate_mean12"] == 1.0


def test_a_window_of_one_row_leaves_the_others_right(spark):
    rows = [dict(machineid=1, tick=t, volt=float(t)) for t in range(1, 14)]
    got = feat.series_features(make_series(spark, rows), windows=(1, 12), counters=None, lookahead=None)
    last = got.where("tick = 13").first()
    assert last.volt_mean1 == 13 and last.volt_std1 is None
    assert last.volt_mean12 == pytest.approx(7.5) and last.volt_std12 == pytest.approx(13 ** 0.5)


def _counters_by_loop(flags, rule, warmup):
    out = []
    for t in range(1, len(flags) + 1):
        events = [i for i in range(1, len(flags) + 1) if flags[i - 1]]
        if rule == "default":
            past = [e for e in events if e <= t]
            out.append(t - past[-1] + 1 if past else t)
        elif rule == "serving":
            past = [e for e in events if warmup < e <= t]
            out.append(t - past[-1] + 1 if past else t)
        else:
            if not events:
                out.append(t)
            elif len(events) == 1:
                out.append(t if t <= events[0] else 0)
            else:
                before = [e for e in events[:-1] if e < t]
                out.append(t - (before[-1] if before else 0))
    return out


PATTERNS = {
    # flag patterns and the counters documented for them (warm-up 3 for serving)
    (0, 0, 0, 0, 0, 0, 0, 0): {"training": [1, 2, 3, 4, 5, 6, 7, 8],
                               "default": [1, 2, 3, 4, 5, 6, 7, 8],
                               "serving": [3, 4, 5, 6, 7, 8]},
    (0, 0, 1, 0, 0, 0, 0, 0): {"training": [1, 2, 3, 0, 0, 0, 0, 0],
                               "default": [1, 2, 1, 2, 3, 4, 5, 6],
                               "serving": [3, 4, 5, 6, 7, 8]},
    (0, 1, 0, 0, 1, 0, 0, 0): {"training": [1, 2, 1, 2, 3, 4, 5, 6],
                               "default": [1, 1, 2, 3, 1, 2, 3, 4],
                               "serving": [3, 4, 1, 2, 3, 4]},
    (0, 1, 0, 1, 0, 0, 1, 0): {"training": [1, 2, 1, 2, 1, 2, 3, 4],
                               "default": [1, 1, 2, 1, 2, 3, 1, 2],
                               "serving": [3, 1, 2, 3, 1, 2]},
}


@pytest.mark.parametrize("rule", ["training", "default", "serving"])
def test_documented_counter_patterns(spark, rule):
    rows = []
    for m, pattern in enumerate(PATTERNS, start=1):
        for t, f in enumerate(pattern, start=1):
            rows.append({"machineid": m, "tick": t, "service2": f})
    out = feat.event_counters(make_series(spark, rows), rule, warmup=3, block_rows=1)
    got = {}
    for r in out.orderBy("machineid", "tick").collect():
        got.setdefault(r["machineid"], []).append(r["service2_since"])
    for m, pattern in enumerate(PATTERNS, start=1):
        assert got[m] == PATTERNS[pattern][rule]
        assert got[m] == _counters_by_loop(list(pattern), rule, 3)[3 - 1 if rule == "serving" else 0:]


@pytest.mark.parametrize("rule", ["training", "default", "serving"])
def test_counters_match_loops_on_random_flags_across_blocks(spark, rule):
    rng = random.Random(7)
    rows, truth = [], {}
    for m in range(1, 25):
        n = rng.randint(1, 400)
        p = rng.choice([0.0, 0.002, 0.02, 0.2])
        flags = [1 if rng.random() < p else 0 for _ in range(n)]
        truth[m] = flags
        rows += [{"machineid": m, "tick": t, "error3": f} for t, f in enumerate(flags, start=1)]
    # Small blocks force many blocks per machine, so carries cross block boundaries.
    out = feat.event_counters(make_series(spark, rows), rule, warmup=36, block_rows=50)
    got = {}
    for r in out.orderBy("machineid", "tick").collect():
        got.setdefault(r["machineid"], []).append(r["error3_since"])
    for m, flags in truth.items():
        want = _counters_by_loop(flags, rule, 36)
        if rule == "serving":
            want = want[35:]
        assert got.get(m, []) == want


@pytest.mark.parametrize("failure,length,labelled", [
    (100, 200, range(16, 101)), (10, 200, range(1, 11)), (84, 200, range(1, 85)),
    (85, 200, range(1, 86)), (200, 200, range(116, 201))])
def test_failure_labels(spark, failure, length, labelled):
    rows = [{"machineid": 3, "tick": t, "failure2": int(t == failure)}
            for t in range(1, length + 1)]
    out = feat.failure_labels(make_series(spark, rows), block_rows=90)
    got = [r["tick"] for r in out.where("label = 1").orderBy("tick").collect()]
    assert got == list(labelled)


def test_blocks_with_halos_equal_one_block(spark, sf001):
    from fleetcast.plans import jobs
    from fleetcast.plans.runtime import materialize
    series = materialize(jobs.machine_series(spark, sf001))
    one = feat.series_features(series).orderBy("machineid", "tick").collect()
    many = feat.series_features(series, block_rows=121).orderBy("machineid", "tick").collect()
    assert one == many


def test_carried_events_join_after_the_windows(spark):
    """What earlier blocks hand on is not sorted with the rows."""
    rows = [{"machineid": 1, "tick": t, "error1": int(t % 50 == 0)} for t in range(1, 301)]
    plan = feat.event_counters(make_series(spark, rows), "training", block_rows=100)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Join") < plan.index("Window")


def test_feature_vectors_keep_order_and_nulls(spark, odd):
    from fleetcast.plans import jobs
    rows = jobs.feature_vectors(spark, odd).join(
        jobs.build_training_set(spark, odd), ["machineid", "tick"]).limit(500).collect()
    for r in rows:
        assert len(r["features"]) == 36
        for i, name in enumerate(schemas.FEATURES):
            v = r[name]
            assert r["features"][i] == (None if v is None else float(v))
