"""Model evaluation: confusion counts, rates, exact interval statistics, importance,
error by tree count and the score-derived fleet reports.

All counts are grouped aggregates with map-side partial aggregation, so a hot machine
costs no more than any other. The only Python is the scalar tail probabilities of
:func:`classification_stats`, evaluated on the one-row-per-machine count table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast import schemas
from fleetcast.operators import scoring
from fleetcast.operators.features import any_failure
from fleetcast.operators.series import BLOCK_ROWS, with_blocks


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def confusion_counts(scored: DataFrame, key: str = "machineid",
                     truth: str = "label", predicted: str = "predicted") -> DataFrame:
    """n, tp, fp, tn, fn per key over rows with a prediction (positive class 1)."""
    rows = scored.where(F.col(predicted).isNotNull())
    p, y = F.col(predicted), F.col(truth)
    agg = rows.groupBy(key).agg(
        F.count(F.when((p == 1) & (y == 1), 1)).alias("tp"),
        F.count(F.when((p == 1) & (y != 1), 1)).alias("fp"),
        F.count(F.when((p != 1) & (y != 1), 1)).alias("tn"),
        F.count(F.when((p != 1) & (y == 1), 1)).alias("fn"))
    return agg.select(key, (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("n"),
                      "tp", "fp", "tn", "fn")


def summary_rates(counts: DataFrame, key: str = "machineid") -> DataFrame:
    """Error rate, accuracy and the usual confusion-matrix ratios; a ratio with a zero
    denominator is null."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    sens = _ratio(tp, tp + fn)
    spec = _ratio(tn, tn + fp)
    err = _ratio(fp + fn, n)
    return counts.select(
        key, "n", "tp", "fp", "tn", "fn",
        err.alias("error_rate"), (F.lit(1.0) - err).alias("accuracy"),
        sens.alias("sensitivity"), spec.alias("specificity"),
        _ratio(tp, tp + fp).alias("ppv"), _ratio(tn, tn + fn).alias("npv"),
        _ratio(tp + fn, n).alias("prevalence"), _ratio(tp, n).alias("detection_rate"),
        _ratio(tp + fp, n).alias("detection_prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"))


def evaluate(scored: DataFrame) -> DataFrame:
    """Confusion counts and summary rates per machine over all scored rows."""
    return summary_rates(confusion_counts(scored))


# Exact binomial statistics ---------------------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
          + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln) * _betacf(b, a, 1.0 - x) / b


def beta_ppf(q: float, a: float, b: float) -> float:
    """Inverse of I_x(a, b) in x, by bisection to double precision."""
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if betainc(a, b, mid) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-17:
            break
    return (lo + hi) / 2


def binom_upper_tail(k: int, n: int, p: float) -> float:
    """P(X >= k) for X ~ Binomial(n, p)."""
    if k <= 0:
        return 1.0
    if k > n:
        return 0.0
    return betainc(k, n - k + 1, p)


def clopper_pearson(x: int, n: int, level: float = 0.95) -> tuple[float, float]:
    alpha = 1 - level
    lower = 0.0 if x == 0 else beta_ppf(alpha / 2, x, n - x + 1)
    upper = 1.0 if x == n else beta_ppf(1 - alpha / 2, x + 1, n - x)
    return lower, upper


_STATS = T.StructType([T.StructField(c, T.DoubleType()) for c in
                       ("acc_lower", "acc_upper", "nir_p", "mcnemar_p")])


@F.pandas_udf(_STATS)
def _tail_stats(tp: pd.Series, fp: pd.Series, tn: pd.Series, fn: pd.Series) -> pd.DataFrame:
    out = []
    for a, b, c, d in zip(tp, fp, tn, fn):
        a, b, c, d = int(a), int(b), int(c), int(d)
        n = a + b + c + d
        if n == 0:
            out.append((None, None, None, None))
            continue
        x = a + c
        lower, upper = clopper_pearson(x, n)
        nir = max(a + d, b + c) / n
        nir_p = binom_upper_tail(x, n, nir)
        if b + d == 0:
            mc = None
        else:
            stat = (abs(b - d) - 1) ** 2 / (b + d)
            mc = math.erfc(math.sqrt(stat / 2))
        out.append((lower, upper, nir_p, mc))
    return pd.DataFrame(out, columns=list(_STATS.fieldNames()), dtype=np.float64)


def classification_stats(counts: DataFrame, key: str = "machineid") -> DataFrame:
    """Accuracy with its exact 95% interval, no-information rate and its one-sided
    binomial test, Cohen's kappa and McNemar's test (continuity corrected)."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    acc = _ratio(tp + tn, n)
    pe = _ratio((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    stats = _tail_stats(tp, fp, tn, fn)
    return counts.select(
        key, acc.alias("accuracy"), stats.alias("_s"),
        _ratio(F.greatest(tp + fn, fp + tn), n).alias("nir"),
        F.when(pe != 1, (acc - pe) / (F.lit(1) - pe)).alias("kappa")
    ).select(key, "accuracy", "_s.acc_lower", "_s.acc_upper", "nir", "_s.nir_p", "kappa",
             "_s.mcnemar_p")


# Model structure -------------------------------------------------------------------

def feature_importance(nodes: DataFrame) -> DataFrame:
    """Per machine and split feature: shares of gain, cover and split count, ranked by
    gain (ties to the smaller feature position)."""
    internal = nodes.where(F.col("feature").isNotNull())
    per = internal.groupBy("machine", "feature").agg(
        F.sum("gain").alias("g"), F.sum("cover").alias("c"), F.count(F.lit(1)).alias("k"))
    whole = Window.partitionBy("machine")
    rank = Window.partitionBy("machine").orderBy(F.col("g").desc(), F.col("feature").asc())
    names = F.array(*[F.lit(c) for c in schemas.FEATURES])
    return per.select(
        "machine", "feature",
        F.get(names, F.col("feature")).alias("feature_name"),
        (F.col("g") / F.sum("g").over(whole)).alias("gain"),
        (F.col("c") / F.sum("c").over(whole)).alias("cover"),
        (F.col("k") / F.sum("k").over(whole)).alias("frequency"),
        F.row_number().over(rank).cast("int").alias("rank"))


def error_by_tree_count(training: DataFrame, nodes: DataFrame,
                        threshold: float = scoring.THRESHOLD) -> DataFrame:
    """Error over complete training rows when only the first r trees score, r = 1..T."""
    rows = scoring.attach_models(training, scoring.machine_name(F.col("machineid")), nodes)
    feats = scoring.feature_array()
    complete = ~F.exists(feats, lambda x: x.isNull())
    rows = rows.where(F.col("trees").isNotNull() & complete)
    leaves = scoring.with_features(lambda x: scoring.leaf_values(x, F.col("trees")))
    # Running sums of the leaf values give the score after each added tree; one pass
    # over the leaves, so every tree is descended once per row.
    running = F.aggregate(
        leaves, F.array().cast("array<double>"),
        lambda acc, v: F.concat(acc, F.array(
            F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + v)))
    per_row = rows.select("machineid", "label",
                          F.posexplode(running).alias("r", "s"))
    wrong = ((F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("s"))) > threshold).cast("int")
             != F.col("label"))
    agg = per_row.groupBy("machineid", (F.col("r") + 1).cast("int").alias("trees")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(wrong, 1)).alias("errors"))
    return agg.select("machineid", "trees", "n", "errors",
                      (F.col("errors") / F.col("n")).alias("error_rate"))


def failure_recall_rows(scored: DataFrame) -> DataFrame:
    """Scored rows whose truth is a coming failure, with the verdict."""
    return scored.where((F.col("label") == 1) & F.col("prediction").isNotNull()).select(
        "machineid", "tick", F.col("label").alias("truth"), "predicted")


def model_coverage_audit(known: DataFrame, nodes: DataFrame) -> DataFrame:
    """Roster machines with readings against stored models (names match exactly)."""
    readings = known.groupBy("machineid").agg(F.count(F.lit(1)).alias("readings")).select(
        scoring.machine_name(F.col("machineid")).alias("machine"), "readings")
    models = nodes.groupBy("machine").agg(F.countDistinct("tree").alias("trees"))
    both = readings.join(models, "machine", "full")
    return both.select(
        "machine",
        F.col("readings").isNotNull().alias("has_readings"),
        F.col("trees").isNotNull().alias("has_model"),
        F.coalesce(F.col("trees"), F.lit(0)).cast("long").alias("trees"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"))


def fleet_latest_risk(scored: DataFrame, series: DataFrame) -> DataFrame:
    """Per machine, its newest scored row with a prediction, with that reading's time."""
    latest = (scored.where(F.col("prediction").isNotNull())
              .groupBy("machineid")
              .agg(F.max_by(F.struct("tick", "prediction", "predicted"), F.col("tick"))
                   .alias("r"))
              .select("machineid", "r.tick", "r.prediction", "r.predicted"))
    times = series.select("machineid", "tick", "datetime")
    joined = times.join(latest, ["machineid", "tick"])
    return joined.select("machineid", "tick", "datetime", "prediction", "predicted")


def riskiest_machines(latest: DataFrame, k: int = 10) -> DataFrame:
    """The k machines with the highest latest failure probability."""
    top = latest.orderBy(F.col("prediction").desc(), F.col("machineid").asc()).limit(k)
    w = Window.orderBy(F.col("prediction").desc(), F.col("machineid").asc())
    return top.select("machineid", F.row_number().over(w).cast("int").alias("rank"),
                      "tick", "prediction")


def failure_lead_time(series: DataFrame, scored: DataFrame, nodes: DataFrame,
                      lookahead: int = schemas.LOOKAHEAD,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each failure reading of a modelled machine, the first alarm within the
    look-ahead before it and the lead in readings.

    Ticks are dense, so "ticks f - L .. f" is a row frame; the frame runs over
    ``(machine, block)`` partitions with a halo of L rows.
    """
    modelled = nodes.select(F.col("machine").alias("_m")).distinct()
    rows = series.select("machineid", "tick", any_failure().alias("failed"))
    rows = rows.join(scored.select("machineid", "tick", "predicted"),
                     ["machineid", "tick"], "left")
    rows = rows.join(modelled, scoring.machine_name(F.col("machineid")) == F.col("_m"),
                     "left_semi")
    blocks = with_blocks(rows, "tick", lookahead, 0, block_rows)
    w = Window.partitionBy("machineid", "_block").orderBy("tick").rowsBetween(-lookahead, 0)
    first = F.min(F.when(F.col("predicted") == 1, F.col("tick"))).over(w)
    out = blocks.select("machineid", "tick", "failed", "_home", first.alias("first_alarm_tick"))
    out = out.where(F.col("_home") & (F.col("failed") == 1))
    return out.select("machineid", F.col("tick").alias("failure_tick"), "first_alarm_tick",
                      (F.col("tick") - F.col("first_alarm_tick")).alias("lead"))


def prediction_differences(batch_scored: DataFrame, stream_out: DataFrame,
                           ticks: Iterable[int] | None = None) -> DataFrame:
    """Batch and streaming predictions of the same readings, matched on machine name
    and tick, with their difference (0 below 1e-9); at the given ticks only, if any are given."""
    if ticks is not None:
        batch_scored = batch_scored.where(F.col("tick").isin([int(t) for t in ticks]))
    batch = batch_scored.where(F.col("prediction").isNotNull()).select(
        "machineid", "tick", scoring.machine_name(F.col("machineid")).alias("_name"),
        F.col("prediction").alias("batch_prediction"))
    stream = stream_out.where(F.col("prediction").isNotNull()).select(
        F.col("machine").alias("_name"), "tick", F.col("prediction").alias("stream_prediction"))
    joined = batch.join(stream, ["_name", "tick"])
    difference = F.col("stream_prediction") - F.col("batch_prediction")
    return joined.select("machineid", "tick", "batch_prediction", "stream_prediction",
                         F.when(F.abs(difference) < 1e-9, 0.0).otherwise(difference).alias("difference"))


def _sql():
    from fleetcast.operators.features import MACHINE_SERIES_SQL
    from fleetcast.operators.machine_log import KNOWN_MACHINE_TELEMETRY_SQL
    score = scoring.SCORE_TRAINING_SET_SQL
    counts = f"""
SELECT machineid,
       count(*) AS n,
       count(CASE WHEN predicted = 1 AND label = 1 THEN 1 END) AS tp,
       count(CASE WHEN predicted = 1 AND label <> 1 THEN 1 END) AS fp,
       count(CASE WHEN predicted <> 1 AND label <> 1 THEN 1 END) AS tn,
       count(CASE WHEN predicted <> 1 AND label = 1 THEN 1 END) AS fn
FROM ({score}) WHERE prediction IS NOT NULL GROUP BY machineid"""
    evaluate = f"""
WITH c AS ({counts})
SELECT machineid, n, tp, fp, tn, fn,
       CASE WHEN n > 0 THEN (fp + fn) / n END AS error_rate,
       CASE WHEN n > 0 THEN 1 - (fp + fn) / n END AS accuracy,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
       CASE WHEN n > 0 THEN (tp + fn) / n END AS prevalence,
       CASE WHEN n > 0 THEN tp / n END AS detection_rate,
       CASE WHEN n > 0 THEN (tp + fp) / n END AS detection_prevalence,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END
         AS balanced_accuracy
FROM c"""
    names = ", ".join(f"'{c}'" for c in schemas.FEATURES)
    importance = f"""
WITH per AS (SELECT machine, feature, sum(gain) AS g, sum(cover) AS c, count(*) AS k
             FROM model_nodes WHERE feature IS NOT NULL GROUP BY machine, feature)
SELECT machine, feature, [{names}][feature + 1] AS feature_name,
       g / sum(g) OVER (PARTITION BY machine) AS gain,
       c / sum(c) OVER (PARTITION BY machine) AS cover,
       k / sum(k) OVER (PARTITION BY machine) AS frequency,
       row_number() OVER (PARTITION BY machine ORDER BY g DESC, feature ASC)::INT AS rank
FROM per"""
    recall = f"""
SELECT machineid, tick, label AS truth, predicted FROM ({score})
WHERE label = 1 AND prediction IS NOT NULL"""
    coverage = f"""
WITH r AS (SELECT 'Machine' || CAST(machineid AS VARCHAR) AS machine, count(*) AS readings
           FROM ({KNOWN_MACHINE_TELEMETRY_SQL}) GROUP BY machineid),
     m AS (SELECT machine, count(DISTINCT tree) AS trees FROM model_nodes GROUP BY machine)
SELECT coalesce(r.machine, m.machine) AS machine, r.machine IS NOT NULL AS has_readings,
       m.machine IS NOT NULL AS has_model, coalesce(m.trees, 0) AS trees,
       coalesce(r.readings, 0) AS readings
FROM r FULL JOIN m ON r.machine = m.machine"""
    latest = f"""
WITH s AS ({score}),
l AS (SELECT machineid, max(tick) AS tick FROM s WHERE prediction IS NOT NULL GROUP BY machineid),
series AS ({MACHINE_SERIES_SQL.replace("SELECT machineid, tick,", "SELECT machineid, tick, datetime,", 1)})
SELECT l.machineid, l.tick, series.datetime, s.prediction, s.predicted
FROM l JOIN s ON s.machineid = l.machineid AND s.tick = l.tick
JOIN series ON series.machineid = l.machineid AND series.tick = l.tick"""
    riskiest = f"""
SELECT machineid, row_number() OVER (ORDER BY prediction DESC, machineid ASC)::INT AS rank,
       tick, prediction
FROM ({latest}) QUALIFY rank <= 10"""
    lead = f"""
WITH s AS ({score}),
series AS ({MACHINE_SERIES_SQL}),
f AS (SELECT machineid, tick AS failure_tick FROM series
      WHERE greatest(failure1, failure2, failure3, failure4) = 1
        AND 'Machine' || CAST(machineid AS VARCHAR) IN (SELECT machine FROM model_nodes)),
a AS (SELECT f.machineid, f.failure_tick, min(s.tick) AS first_alarm_tick
      FROM f LEFT JOIN s ON s.machineid = f.machineid AND s.predicted = 1
       AND s.tick BETWEEN f.failure_tick - {schemas.LOOKAHEAD} AND f.failure_tick
      GROUP BY f.machineid, f.failure_tick)
SELECT machineid, failure_tick, first_alarm_tick, failure_tick - first_alarm_tick AS lead FROM a"""
    return counts, evaluate, importance, recall, coverage, latest, riskiest, lead


(CONFUSION_COUNTS_SQL, EVALUATE_MACHINE_MODELS_SQL, FEATURE_IMPORTANCE_SQL,
 FAILURE_RECALL_ROWS_SQL, MODEL_COVERAGE_AUDIT_SQL, FLEET_LATEST_RISK_SQL,
 RISKIEST_MACHINES_SQL, FAILURE_LEAD_TIME_SQL) = _sql()
