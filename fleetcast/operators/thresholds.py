"""Alarm thresholds: at which failure probability a machine's model should raise an alarm, and how well it ranks.

Every score that a machine's model gives is tried. Rows are counted by score first; what lies above and below each
score then comes from running totals over the different scores, which are split over tasks where one machine has
very many. All comparisons are between whole numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.operators.scoring import SCORE_TRAINING_SET_SQL, THRESHOLD
from fleetcast.operators.series import running_totals
from fleetcast.plans.runtime import materialize, small_table


def choose_alarm_thresholds(scored: DataFrame, default: float = THRESHOLD, digits: int = 9) -> DataFrame:
    """Per machine with scored rows of both labels: the score above which alarms give the greatest balanced accuracy
    (the smallest of equally good ones), that accuracy and the one at ``default``, and the area under the ROC curve:
    the chance that a row before a failure scores higher than another, equal scores counting half."""
    rows = scored.where("prediction IS NOT NULL").select("machineid", F.round("prediction", digits).alias("score"), "label")
    scores = materialize(rows.groupBy("machineid", "score").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"), F.count(F.when(F.col("label") != 1, 1)).alias("neg")), "scores")
    totals = small_table(scores.groupBy("machineid").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
                         .where("positives > 0 AND negatives > 0"))
    upto = running_totals(scores, "machineid", "score", ["pos", "neg"]).join(totals, "machineid")

    def whole(c):
        return F.col(c).cast("decimal(18,0)")

    above = (F.col("positives") - F.col("pos_upto")).cast("decimal(18,0)")
    # Twice the balanced accuracy, times both totals.
    balance = above * whole("negatives") + whole("neg_upto") * whole("positives")
    pairs = 2 * above * whole("neg") + whole("pos") * whole("neg")
    upto = upto.withColumn("_balance", balance.cast("decimal(38,0)")).withColumn("_pairs", pairs.cast("decimal(38,0)"))
    both = 2.0 * F.col("positives") * F.col("negatives")
    best = upto.groupBy("machineid", "positives", "negatives").agg(
        F.max(F.struct("_balance", (-F.col("score")).alias("_score"))).alias("best"), F.sum("_pairs").alias("pairs"),
        F.sum(F.when(F.col("score") > default, F.col("pos")).otherwise(0)).alias("alarms"),
        F.sum(F.when(F.col("score") <= default, F.col("neg")).otherwise(0)).alias("quiet"))
    return best.select(
        "machineid", "positives", "negatives", (-F.col("best._score")).alias("threshold"),
        (F.col("best._balance").cast("double") / both).alias("balanced_accuracy"),
        ((F.col("alarms") / F.col("positives") + F.col("quiet") / F.col("negatives")) / 2).alias("default_balanced_accuracy"),
        (F.col("pairs").cast("double") / both).alias("auc"))


# Reference SQL (DuckDB, over the raw tables and model_nodes): every score tried against all rows.
CHOOSE_ALARM_THRESHOLDS_SQL = f"""
WITH r AS (SELECT machineid, round(prediction, 9) AS p, label FROM ({SCORE_TRAINING_SET_SQL}) WHERE prediction IS NOT NULL),
n AS (SELECT machineid, p, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg FROM r GROUP BY ALL),
t AS (SELECT machineid, sum(pos) AS positives, sum(neg) AS negatives FROM n GROUP BY machineid
      HAVING sum(pos) > 0 AND sum(neg) > 0),
c AS (SELECT a.machineid, a.p, positives, negatives,
             coalesce(sum(b.pos) FILTER (b.p > a.p), 0) AS tp, coalesce(sum(b.neg) FILTER (b.p <= a.p), 0) AS tn,
             any_value(a.neg) * (2 * coalesce(sum(b.pos) FILTER (b.p > a.p), 0) + any_value(a.pos)) AS pairs
      FROM n a JOIN n b ON a.machineid = b.machineid JOIN t ON t.machineid = a.machineid
      GROUP BY a.machineid, a.p, positives, negatives),
d AS (SELECT machineid, coalesce(sum(pos) FILTER (p > {THRESHOLD}), 0) AS tp, coalesce(sum(neg) FILTER (p <= {THRESHOLD}), 0) AS tn
      FROM n GROUP BY machineid)
SELECT c.machineid, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       -max((c.tp * negatives + c.tn * positives, -p))[2] AS threshold,
       max(c.tp * negatives + c.tn * positives) / (2 * positives * negatives) AS balanced_accuracy,
       (any_value(d.tp) / positives + any_value(d.tn) / negatives) / 2 AS default_balanced_accuracy,
       sum(pairs) / (2 * positives * negatives) AS auc
FROM c JOIN d ON c.machineid = d.machineid GROUP BY c.machineid, positives, negatives
"""
