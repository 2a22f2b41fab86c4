"""Scoring with stored boosted-tree models, entirely inside the JVM.

Each machine's node rows are packed once into one row: an array of trees ordered by
tree number, each as flat arrays of its nodes, plus the tree's depth.
A feature row joins its machine's packed model (broadcast when the store is small
enough, otherwise a shuffle join that adaptive execution can split when one machine
is hot) and descends every tree with nested ``aggregate`` higher-order functions;
the leaf values are summed and passed through the logistic function. The same
expression serves batch tables and streams.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schemas

# Model stores with at most this many nodes are broadcast to every task.
BROADCAST_NODES = 1_000_000
THRESHOLD = 0.5


def machine_name(machineid: Column) -> Column:
    """A machine's name in messages and in the model store: 'Machine' + id."""
    return F.concat(F.lit(schemas.MACHINE_PREFIX), machineid.cast("string"))


def pack_models(nodes: DataFrame) -> DataFrame:
    """One row per machine: ``trees`` = array of trees by number, each as flat arrays in the order of its node ids.

    Children are given by their position in these arrays, so that a step down the tree reads one place however large
    the tree is. The depth is found level by level, reading every node once.
    """
    position = F.row_number().over(Window.partitionBy("machine", "tree").orderBy("node")) - 1
    placed = nodes.withColumn("at", position)
    children = placed.select("machine", "tree", F.col("node").alias("_child"), F.col("at").alias("_at"))
    for side in ("left", "right"):
        found = children.withColumnsRenamed({"_child": f"{side}_id", "_at": side})
        placed = placed.join(found, ["machine", "tree", f"{side}_id"], "left")
    flat = placed.groupBy("machine", "tree").agg(F.sort_array(F.collect_list(
        F.struct("at", "node", "feature", "threshold", "left", "right", "leaf_value"))).alias("n"))
    flat = flat.select("machine", "tree", *[F.col("n")[c].alias(c) for c in
                                            ("node", "feature", "threshold", "left", "right", "leaf_value")])
    depth = F.expr("""
        aggregate(sequence(1, size(node)), named_struct('level', array(array_position(node, 0) - 1), 'depth', -1L),
          (acc, _) -> IF(size(acc.level) = 0, acc, named_struct(
              'level', flatten(transform(acc.level, i ->
                  filter(array(get(left, cast(i as int)), get(right, cast(i as int))), c -> c IS NOT NULL))),
              'depth', acc.depth + 1))).depth""")
    tree = F.struct("tree", depth.cast("int").alias("depth"), (F.array_position("node", F.lit(0)) - 1).cast("int").alias("root"),
                    "node", "feature", "threshold", "left", "right", "leaf_value")
    return flat.select("machine", tree.alias("t")).groupBy("machine").agg(F.sort_array(F.collect_list("t")).alias("trees"))


def feature_array(columns: Sequence[str] = schemas.FEATURES) -> Column:
    """Model input: features in model order, rounded to 32-bit floats."""
    return F.array(*[F.col(c).cast("float").cast("double") for c in columns])


def _leaf_of(features: Column, t: Column) -> Column:
    """Position of the leaf that ``features`` reach in tree ``t``; one step per level."""
    return F.aggregate(
        F.sequence(F.lit(0), t["depth"]), t["root"],
        lambda n, _: F.when(F.get(t["feature"], n).isNull(), n)
        .when(F.get(features, F.get(t["feature"], n)) <= F.get(t["threshold"], n), F.get(t["left"], n))
        .otherwise(F.get(t["right"], n)))


def leaf_values(features: Column, trees: Column) -> Column:
    """Per tree, in tree order, the leaf value that ``features`` reach. A node without
    a split feature ends the descent; a reached node without a leaf value (a damaged
    model) contributes 0."""
    return F.transform(trees, lambda t: F.coalesce(F.get(t["leaf_value"], _leaf_of(features, t)), F.lit(0.0)))


def leaves_reached(features: Column, trees: Column) -> Column:
    """Per tree its number and the id of the leaf that ``features`` reach."""
    return F.transform(trees, lambda t: F.struct(
        t["tree"].alias("tree"), F.get(t["node"], _leaf_of(features, t)).alias("node")))


def probability(features: Column, trees: Column) -> Column:
    """Failure probability; null without a model or with a null feature."""
    leaves = leaf_values(features, trees)
    total = F.aggregate(leaves, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
    has_null = F.exists(features, lambda x: x.isNull())
    return F.when(trees.isNull() | has_null, F.lit(None).cast("double")).otherwise(p)


def classify(prediction: Column, threshold: float = THRESHOLD) -> Column:
    """1 when the probability exceeds the threshold (exactly the threshold is 0)."""
    return F.when(prediction.isNotNull(), (prediction > threshold).cast("int"))


def with_features(use: Callable[[Column], Column]) -> Column:
    """``use(features)`` with the feature array built once a row; each step down a tree would build it anew."""
    return F.get(F.transform(F.array(feature_array()), use), F.lit(0))


def attach_models(rows: DataFrame, name: Column, nodes: DataFrame,
                  max_nodes: int = BROADCAST_NODES) -> DataFrame:
    """Left-join each row with its machine's packed model (column ``trees``)."""
    models = pack_models(nodes).withColumnRenamed("machine", "_model_machine")
    if nodes.limit(max_nodes + 1).count() <= max_nodes:
        models = F.broadcast(models)
    return rows.join(models, name == F.col("_model_machine"), "left").drop("_model_machine")


def score_training_set(training: DataFrame, nodes: DataFrame,
                       threshold: float = THRESHOLD) -> DataFrame:
    """machineid, tick, label, prediction and predicted class for every training row."""
    rows = attach_models(training, machine_name(F.col("machineid")), nodes)
    prediction = with_features(lambda x: probability(x, F.col("trees")))
    scored = rows.select("machineid", "tick", "label", prediction.alias("prediction"))
    return scored.withColumn("predicted", classify(F.col("prediction"), threshold))


def _score_sql() -> str:
    from fleetcast.operators.features import TRAINING_SET_SQL
    x = ", ".join(f"CAST(CAST({c} AS FLOAT) AS DOUBLE)" for c in schemas.FEATURES)
    return f"""
WITH RECURSIVE t AS ({TRAINING_SET_SQL}),
f AS (SELECT machineid, tick, label, [{x}] AS x, 'Machine' || CAST(machineid AS VARCHAR) AS m
      FROM t),
walk AS (
  SELECT f.machineid, f.tick, n.machine, n.tree, n.node, n.feature, n.threshold, n.left_id,
         n.right_id, n.leaf_value, f.x
  FROM f JOIN model_nodes n ON n.machine = f.m AND n.node = 0
  UNION ALL
  SELECT w.machineid, w.tick, c.machine, c.tree, c.node, c.feature, c.threshold, c.left_id,
         c.right_id, c.leaf_value, w.x
  FROM walk w JOIN model_nodes c ON c.machine = w.machine AND c.tree = w.tree
   AND c.node = CASE WHEN w.x[w.feature + 1] <= w.threshold THEN w.left_id ELSE w.right_id END
  WHERE w.feature IS NOT NULL),
s AS (SELECT machineid, tick, sum(leaf_value) AS s FROM walk WHERE feature IS NULL
      GROUP BY machineid, tick),
p AS (SELECT f.machineid, f.tick, f.label,
             CASE WHEN s.s IS NULL OR len(list_filter(f.x, lambda v: v IS NULL)) > 0 THEN NULL
                  ELSE 1 / (1 + exp(-s.s)) END AS prediction
      FROM f LEFT JOIN s ON f.machineid = s.machineid AND f.tick = s.tick)
SELECT machineid, tick, label, prediction,
       CASE WHEN prediction IS NULL THEN NULL ELSE (prediction > 0.5)::INT END AS predicted
FROM p
"""


# Reference SQL (DuckDB, over the raw tables and model_nodes): every training row scored
# by walking its machine's trees with a recursive query.
SCORE_TRAINING_SET_SQL = _score_sql()
