"""One boosted-tree model over the rows of a whole fleet, grown on the cluster.

Rows are kept as the numbers of the bins that their features fall in, with the label and the
log odds that the trees so far give. Each tree is grown in two steps:

1. While a node has more than ``TASK_ROWS`` rows, its sums by feature and bin are taken where the
   rows lie, for all such nodes at once, and added up to choose its split.
2. The rows of each smaller node go to one task, which grows the tree from there on with the
   learner of the machines' own models.

So a task never holds more than ``TASK_ROWS`` rows, and small nodes, by far the most, cost no job of their own.
A node's cover is its number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators import booster
from fleetcast.plans.runtime import materialize

BINS = 64
TASK_ROWS = 100_000
LAM = 1.0
MIN_CHILD = 1.0

# Gradients are multiples of 1 / EXACT, so that their sums don't depend on the order of the rows.
EXACT = float(1 << 24)

ROW = "bins binary, label double, margin double"
NODE = "node int, feature int, threshold double, left_id int, right_id int, leaf_value double, gain double, cover double"
NODE_FIELDS = pa.schema([(c, {"int": pa.int32(), "double": pa.float64()}[kind]) for c, kind in map(str.split, NODE.split(", "))])
WIDTH = len(schemas.FEATURES)


def cut_points(rows: DataFrame) -> list[np.ndarray]:
    """Split thresholds of each feature: its distinct quantiles."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.select(*[F.col(c).cast("float").cast("double").alias(c) for c in schemas.FEATURES]).approxQuantile(
        schemas.FEATURES, shares, 0.1 / BINS)
    return [np.unique(q) for q in found]


def binned_rows(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Each row's bins: for every feature, the number of cut points below its value."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.stack([np.searchsorted(c, batch.column(f).to_numpy().astype(np.float64), side="left")
                             for f, c in enumerate(cuts)], axis=1)
            yield to_rows(bins.astype(np.uint8), batch.column(WIDTH), np.zeros(len(bins)))

    return rows.select(*[F.col(c).cast("float") for c in schemas.FEATURES], F.col("label").cast("double")).mapInArrow(read, ROW)


def to_rows(bins: np.ndarray, label: pa.Array, margin: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(bins) + 1, dtype=np.int32) * WIDTH
    packed = pa.Array.from_buffers(pa.binary(), len(bins), [None, pa.py_buffer(offsets), pa.py_buffer(bins.tobytes())])
    return pa.RecordBatch.from_arrays([packed, label, pa.array(margin)], names=["bins", "label", "margin"])


def bins_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WIDTH)


def gradients(label: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-margin))
    return np.round((p - label) * EXACT) / EXACT, np.round(p * (1 - p) * EXACT) / EXACT


def node_of(bins: np.ndarray, top: list[dict]) -> np.ndarray:
    """The node of the tree's upper part that each row reaches. Children come after their parents."""
    at = np.zeros(len(bins), np.int32)
    for i, node in enumerate(top):
        if "cut" in node:
            here = np.flatnonzero(at == i)
            at[here] = np.where(bins[here, node["feature"]] <= node["cut"], node["left_id"], node["right_id"])
    return at


def choose_splits(rows: DataFrame, top: list[dict], large: list[int], usable: np.ndarray) -> dict[int, dict]:
    """For each of the ``large`` nodes the sums of its gradients and its best split, if it has one."""
    place = np.full(len(top), -1)
    place[large] = np.arange(len(large))
    cells = WIDTH * BINS

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(large), 3, cells))
        for batch in batches:
            bins = bins_of(batch.column(0))
            at = place[node_of(bins, top)]
            g, h = gradients(batch.column(1).to_numpy(), batch.column(2).to_numpy())
            for k in np.unique(at[at >= 0]):
                here = at == k
                cell = (bins[here] + np.arange(WIDTH) * BINS).ravel()
                for j, weights in enumerate((g[here], h[here], None)):
                    sums[k, j] += np.bincount(cell, None if weights is None else np.repeat(weights, WIDTH), minlength=cells)
        met = np.flatnonzero(sums[:, 2].any(axis=1))
        yield pa.RecordBatch.from_pydict({"at": pa.array(met, pa.int32()), "sums": [sums[k].tobytes() for k in met]})

    def choose(parts: pa.Table) -> pa.Table:
        g, h, n = sum(np.frombuffer(s, np.float64) for s in parts["sums"].to_pylist()).reshape(3, WIDTH, BINS)
        G, H = g[0].sum(), h[0].sum()
        gain, feature, cut = booster.best_split((g, h), G, H, usable, LAM, MIN_CHILD) or (None, None, None)
        left = None if gain is None else int(n[feature, :cut + 1].sum())
        return pa.table({"at": parts["at"][:1], "G": [G], "H": [H], "gain": pa.array([gain], pa.float64()),
                         "feature": pa.array([feature], pa.int32()), "cut": pa.array([cut], pa.int32()),
                         "n_left": pa.array([left], pa.int64())})

    found = (rows.mapInArrow(add_up, "at int, sums binary").groupBy("at")
             .applyInArrow(choose, "at int, G double, H double, gain double, feature int, cut int, n_left long"))
    return {large[r["at"]]: r.asDict() for r in found.collect()}


def grow_top(rows: DataFrame, n: int, cuts: list[np.ndarray], usable: np.ndarray, max_depth: int, eta: float,
             task_rows: int) -> list[dict]:
    """The upper part of a tree. Its leaves have a value, or few enough rows for one task."""
    top = [{"depth": 0, "rows": n}]
    while large := [i for i, node in enumerate(top) if node["rows"] > task_rows and "cover" not in node]:
        for i, found in sorted(choose_splits(rows, top, large, usable).items()):
            node = top[i]
            node["cover"] = float(node["rows"])
            if found["gain"] is None or node["depth"] == max_depth:
                node["leaf_value"] = -found["G"] / (found["H"] + LAM) * eta
                continue
            feature, cut = found["feature"], found["cut"]
            node |= {"feature": feature, "cut": cut, "threshold": float(cuts[feature][cut]), "gain": found["gain"],
                     "left_id": len(top), "right_id": len(top) + 1}
            top += [{"depth": node["depth"] + 1, "rows": k} for k in (found["n_left"], node["rows"] - found["n_left"])]
    return top


def grow_rest(rows: DataFrame, top: list[dict], cuts: list[np.ndarray], usable: np.ndarray, max_depth: int,
              eta: float) -> DataFrame:
    """The rows with the log odds of the finished tree added, and below them the nodes of its lower part."""
    values = np.array([node.get("leaf_value", 0.0) for node in top])
    unfinished = np.array(["cover" not in node for node in top])
    depths, size = [node["depth"] for node in top], len(top)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = bins_of(batch.column(0))
            at = node_of(bins, top)
            yield to_rows(bins, batch.column(1), batch.column(2).to_numpy() + values[at]).append_column(
                "top", pa.array(at, mask=~unfinished[at]))

    def grow(group: pa.Table) -> pa.Table:
        at, bins = group["top"][0].as_py(), bins_of(group["bins"])
        margin = group["margin"].to_numpy()
        nodes, leaf = booster.grow_tree(bins, cuts, usable, *gradients(group["label"].to_numpy(), margin), depth=depths[at],
                                        max_depth=max_depth, lam=LAM, min_child=MIN_CHILD, eta=eta)
        for node in nodes:  # the first one takes its place in the upper part, the others get numbers that no other task gives
            node |= {c: node[c] * size + at for c in ("node", "left_id", "right_id") if node[c] is not None}
            node["cover"] = float(node["rows"])
        grown = group.select(["bins", "label"]).append_column("margin", pa.array(margin + leaf))
        found = pa.Table.from_pylist(nodes, schema=NODE_FIELDS)
        return pa.concat_tables([grown, found], promote_options="default")

    placed = rows.mapInArrow(place, f"{ROW}, top int")
    grown = placed.where("top IS NOT NULL").groupBy("top").applyInArrow(grow, f"{ROW}, {NODE}")
    return grown.unionByName(placed.where("top IS NULL").drop("top"), allowMissingColumns=True)


def fit(rows: DataFrame, rounds: int, max_depth: int, eta: float, task_rows: int = TASK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Fit boosted trees to ``rows`` (features without nulls, and ``label``). Returns the node rows, and for each row its
    ``label`` and the log odds that the model gives it, ``margin``."""
    spark = rows.sparkSession
    cuts = cut_points(rows)
    usable = np.arange(BINS - 1) < np.array([[len(c)] for c in cuts])
    rows = materialize(binned_rows(rows, cuts), "binned")
    n, upper, trees = rows.count(), [], []
    for t in range(rounds):
        top = grow_top(rows, n, cuts, usable, max_depth, eta, task_rows)
        grown = materialize(grow_rest(rows, top, cuts, usable, max_depth, eta), "boosted")
        rows = grown.where("bins IS NOT NULL").select("bins", "label", "margin")
        trees.append(grown.where("node IS NOT NULL").select(F.lit(t).alias("tree"), *NODE_FIELDS.names))
        upper += [(t, i, *[node.get(c) for c in NODE_FIELDS.names[1:]]) for i, node in enumerate(top) if "cover" in node]
    nodes = spark.createDataFrame(upper, f"tree int, {NODE}")
    for tree in trees:
        nodes = nodes.unionByName(tree)
    return nodes, rows.select("label", "margin")
