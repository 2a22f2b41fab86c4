"""Thresholds, explanations and live alarms against plain loops."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators import scoring, series, thresholds
from fleetcast.streaming import alarms


def test_thresholds_equal_a_sweep_over_all_rows(spark):
    rng = random.Random(2)
    rows = [(m, rng.randint(0, 1), rng.choice([0.1, 0.25, 0.5, 0.7, rng.random()])) for m in (1, 2, 3) for _ in range(60)]
    rows += [(4, 1, 0.5), (4, 0, 0.5), (5, 1, 0.9), (6, 0, None), (6, 1, 0.2), (6, 0, 0.3), (7, 1, 0.75), (7, 0, 0.2), (7, 0, 0.6)]
    got = {r.machineid: r for r in thresholds.choose_alarm_thresholds(
        spark.createDataFrame(rows, "machineid long, label int, prediction double")).collect()}
    assert set(got) == {1, 2, 3, 4, 6, 7}
    for m, r in got.items():
        pos = [round(p, 9) for i, label, p in rows if i == m and label and p is not None]
        neg = [round(p, 9) for i, label, p in rows if i == m and not label and p is not None]

        def balance(c):
            return sum(p > c for p in pos) * len(neg) + sum(p <= c for p in neg) * len(pos)

        best = min(pos + neg, key=lambda c: (-balance(c), c))
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        pairs = len(pos) * len(neg)
        assert (r.positives, r.negatives, r.threshold) == (len(pos), len(neg), best)
        assert (r.balanced_accuracy, r.default_balanced_accuracy, r.auc) == pytest.approx(
            (balance(best) / pairs / 2, balance(0.5) / pairs / 2, wins / pairs))


def test_running_totals_of_a_key_cut_over_partitions(spark):
    rows = [(k, i, i % 7) for k in range(3) for i in range(500 if k == 1 else 5)]
    random.Random(1).shuffle(rows)
    got = series.running_totals(spark.createDataFrame(rows, "k int, i int, v long"), "k", "i", ["v"]).collect()
    assert {(r.k, r.i): r.v_upto for r in got} == {(k, i): sum(j % 7 for j in range(i + 1)) for k, i, _ in rows}


def random_tree(rng, tree, size, machine="Machine1"):
    """Node rows of a tree made up for the test, with gaps between the node ids."""
    ids = [0, *rng.sample(range(1, size * 5), size * 2)]
    rows, leaves = {0: None}, [0]
    for k in range(size):
        node = leaves.pop(rng.randrange(len(leaves)))
        left, right = ids[2 * k + 1], ids[2 * k + 2]
        rows[node] = (rng.randrange(36), rng.random(), left, right)
        leaves += [left, right]
    return [(machine, tree, n, *rows[n], None, 1.0, 1.0) if rows.get(n) else
            (machine, tree, n, None, None, None, None, rng.choice([None, rng.uniform(-1, 1)]), None, float(rng.randint(0, 3)))
            for n in {*rows, *leaves}]


def test_a_tree_of_ten_thousand_nodes(spark):
    """A chain of splits made up for the test: row ``t`` leaves it after ``t`` steps."""
    n = 400
    chain = [("Machine1", 0, 2 * i, 0, float(i), 2 * i + 1, 2 * i + 2, None, 1.0, 1.0) for i in range(n)]
    chain += [("Machine1", 0, 2 * i + 1, None, None, None, None, i / n, None, 1.0) for i in range(n)]
    chain += [("Machine1", 0, 2 * n, None, None, None, None, 1.0, None, 1.0)]
    wide = random_tree(random.Random(3), 1, 5000)
    table = spark.createDataFrame(chain + wide, schemas.MODEL_NODES)
    trees = scoring.pack_models(table).first().trees
    assert [len(t.node) for t in trees] == [2 * n + 1, 10_001] and trees[0].depth == n
    rows = spark.range(0, n, 57).select(F.array(F.col("id").cast("double"), *[F.lit(0.5)] * 35).alias("x"), "id")
    rows = rows.crossJoin(F.broadcast(scoring.pack_models(table)))
    for r in rows.select("id", scoring.leaf_values(F.col("x"), F.col("trees")).alias("v")).collect():
        assert r.v[0] == r.id / n


def test_alarms_over_batches_and_a_restart(spark, tmp_path):
    rng = random.Random(9)
    start = datetime.datetime(2026, 3, 1)
    rows = [(m, start + datetime.timedelta(seconds=5 * i), None if m == "C" else round(rng.random() ** (2 if i // 9 % 2 else 0.2), 2))
            for i in range(60) for m in "ABC"] + [("A", start + datetime.timedelta(days=2), 0.5)]
    schema = "machine string, instant timestamp, prediction double"

    def run(some, name):
        for k, chunk in enumerate(some):
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}-in/{k}")
            stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/{name}-in")
            alarms.start_alarm_job(stream, f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint", available_now=True).awaitTermination()
            yield {(r.machine, r.started): (r.ended, r.records, r.peak) for r in alarms.read_alarms(spark, f"{tmp_path}/{name}").collect()}

    want, last = {}, {}
    for m, instant, p in rows:
        if p is not None and p > 0.5:
            key = last.setdefault(m, (m, instant))
            _, n, peak = want.get(key, (None, 0, 0.0))
            want[key] = (None, n + 1, max(peak, p))
        elif m in last:
            key = last.pop(m)
            want[key] = (instant, *want[key][1:])
    # The second batch repeats the end of the first one.
    many = list(run([rows[:70], rows[50:90], rows[90:91], rows[91:]], "many"))
    assert many[-1] == want == list(run([rows], "one"))[-1]
    assert any(ended is None for ended, _, _ in many[0].values()) and len(want) > 6
