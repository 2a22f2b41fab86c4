"""Scoring with a fixed two-tree model, training, the model store and the split."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators import booster, evaluation, scoring
from fleetcast.plans import jobs
from fleetcast.sources import models

# A small invented model: (tree, node, feature, threshold, left, right, leaf, gain, cover)
FIXED = [
    (0, 0, 4, 163.0001, 1, 2, None, 8.0, 100.0),
    (0, 1, None, None, None, None, -1.0, None, 60.0),
    (0, 2, 28, 100.5, 3, 4, None, 4.0, 40.0),
    (0, 3, None, None, None, None, -0.25, None, 20.0),
    (0, 4, None, None, None, None, 1.0, None, 20.0),
    (1, 0, 32, 24.5, 1, 2, None, 4.0, 100.0),
    (1, 1, None, None, None, None, 0.5, None, 30.0),
    (1, 2, None, None, None, None, -0.5, None, 70.0),
]


def fixed_nodes(spark, machines):
    rows = [(f"Machine{m}", *n) for m in machines for n in FIXED]
    return spark.createDataFrame(rows, schemas.MODEL_NODES)


def test_fixed_model_matches_case_expressions(spark, sf001):
    training_set = jobs.training_table(spark, sf001)
    ids = [r[0] for r in training_set.select("machineid").distinct().collect()]
    even = [m for m in ids if m % 2 == 0]
    scored = scoring.score_training_set(training_set, fixed_nodes(spark, even)).collect()
    feats = {(r["machineid"], r["tick"]): r for r in training_set.collect()}
    def f32(v):
        return float(np.float32(v))

    for r in scored:
        row = feats[(r["machineid"], r["tick"])]
        values = [row[c] for c in schemas.FEATURES]
        if r["machineid"] % 2 or any(v is None for v in values):
            assert r["prediction"] is None and r["predicted"] is None
            continue
        t0 = -1.0 if f32(row["volt_mean12"]) <= 163.0001 else (
            -0.25 if f32(row["service1_since"]) <= 100.5 else 1.0)
        t1 = 0.5 if f32(row["error1_since"]) <= 24.5 else -0.5
        p = 1 / (1 + math.exp(-(t0 + t1)))
        assert r["prediction"] == pytest.approx(p, rel=1e-12)
        assert r["predicted"] == int(p > 0.5)


def test_probability_one_half_is_negative(spark):
    rows = [("Machine1", 0, 0, None, None, None, None, 0.0, None, 1.0)]
    nodes = spark.createDataFrame(rows, schemas.MODEL_NODES)
    training_set = spark.createDataFrame(
        [(1, 40, *[1.0] * 28, *[1] * 8, 0)],
        "machineid long, tick long, " + ", ".join(
            f"{c} {'long' if c.endswith('_since') else 'double'}" for c in schemas.FEATURES)
        + ", label int")
    r = scoring.score_training_set(training_set, nodes).first()
    assert r["prediction"] == 0.5 and r["predicted"] == 0


def test_store_round_trip_and_partial_overwrite(spark):
    store = tempfile.mkdtemp(prefix="store-") + "/models"
    assert models.load_model_nodes(spark, store).count() == 0
    models.save_machine_models(fixed_nodes(spark, [1, 2]), store)
    first = models.load_model_nodes(spark, store)
    assert sorted(first.collect()) == sorted(fixed_nodes(spark, [1, 2]).collect())
    replacement = fixed_nodes(spark, [2]).where("tree = 1")
    models.save_machine_models(replacement, store)
    after = models.load_model_nodes(spark, store)
    assert after.where("machine = 'Machine1'").count() == len(FIXED)
    assert after.where("machine = 'Machine2'").count() == 3


def test_booster_learns_separable_data():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 36))
    y = ((x[:, 4] > 0.3) & (x[:, 30] < 1.0)).astype(float)
    nodes, errors = booster.fit(x, y, rounds=10, max_depth=20)
    majority = min(y.mean(), 1 - y.mean())
    assert errors[-1] < majority and errors[-1] < 0.02
    by_tree = {}
    for n in nodes:
        by_tree.setdefault(n["tree"], {})[n["node"]] = n
    for tree in by_tree.values():
        for n in tree.values():
            if n["feature"] is not None:
                assert n["left_id"] in tree and n["right_id"] in tree
            else:
                assert n["leaf_value"] is not None


def test_booster_counts_few_and_many_rows_alike(monkeypatch):
    """Sums taken for all features at once give the same trees as those taken feature by feature."""
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=(400, 4)), rng.integers(0, 3, 400), np.ones(400)])
    y = (rng.random(400) < 0.2 + 0.6 * (x[:, 1] > 0.5)).astype(float)
    found = []
    for few in (0, 1000):
        monkeypatch.setattr(booster, "FEW_ROWS", few)
        found.append(booster.fit(x, y, rounds=3))
    assert found[0] == found[1]


def test_booster_single_class_predicts_that_class():
    x = np.random.default_rng(2).normal(size=(50, 36))
    nodes, errors = booster.fit(x, np.ones(50))
    assert errors[-1] == 0.0


def test_classification_statistics_known_values(spark):
    counts = spark.createDataFrame([(1, 10, 3, 2, 2, 3), (2, 0, 0, 0, 0, 0)],
                                   "machineid long, n long, tp long, fp long, tn long, fn long")
    rows = {r["machineid"]: r for r in evaluation.classification_stats(counts).collect()}
    r = rows[1]
    assert r["accuracy"] == 0.5
    assert r["acc_lower"] == pytest.approx(0.1870860284, abs=1e-9)
    assert r["acc_upper"] == pytest.approx(0.8129139716, abs=1e-9)
    assert r["nir"] == pytest.approx(0.6)
    assert r["nir_p"] == pytest.approx(0.8337613824, abs=1e-9)
    assert r["kappa"] == pytest.approx(0.0, abs=1e-12)
    assert r["mcnemar_p"] == pytest.approx(1.0, abs=1e-12)
    assert all(rows[2][c] is None for c in ("accuracy", "acc_lower", "nir", "kappa", "mcnemar_p"))


def test_error_by_tree_count_ends_at_the_evaluation(spark, sf001):
    rows = jobs.error_by_tree_count(spark, sf001).collect()
    evaluated = {r["machineid"]: r for r in jobs.evaluate_machine_models(spark, sf001).collect()}
    last = {}
    for r in rows:
        if r["trees"] > last.get(r["machineid"], (0, None))[0]:
            last[r["machineid"]] = (r["trees"], r)
    for m, (_, r) in last.items():
        assert r["n"] == evaluated[m]["n"]
        assert r["error_rate"] == pytest.approx(evaluated[m]["error_rate"])


def test_feature_importance_shares_sum_to_one(spark, sf001):
    rows = jobs.feature_importance(spark, sf001).collect()
    for m in {r["machine"] for r in rows}:
        mine = [r for r in rows if r["machine"] == m]
        for c in ("gain", "cover", "frequency"):
            assert sum(r[c] for r in mine) == pytest.approx(1.0)
        assert sorted(r["rank"] for r in mine) == list(range(1, len(mine) + 1))


def _majority_error(train_rows, test_rows):
    """Test error of always predicting each machine's majority training class."""
    errors = 0
    for m in {r["machineid"] for r in test_rows}:
        labels = [r["label"] for r in train_rows if r["machineid"] == m]
        majority = int(sum(labels) * 2 > len(labels))
        errors += sum(1 for r in test_rows if r["machineid"] == m and r["label"] != majority)
    return errors
