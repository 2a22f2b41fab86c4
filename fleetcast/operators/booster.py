"""A compact gradient-boosted tree learner for one machine's rows, run inside a Spark
task by :func:`fleetcast.operators.training.train_machine_models`. The fleet's model
(:mod:`fleetcast.operators.pooled`) grows the lower parts of its trees with it.

Logistic loss with second-order (Newton) leaf values and split gains, L2 leaf
regularisation ``lam``, a minimum hessian per child, and candidate thresholds at
feature quantiles (at most ``bins`` per feature). Trees grow depth-first up to
``max_depth``. The result is a list of node rows in the model-store layout: a row
goes left when ``x <= threshold``, and the probability is the logistic function of
the summed leaf values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Up to so many rows, a node's sums are taken for all features in one go.
FEW_ROWS = 4096


def _candidates(x: np.ndarray, bins: int) -> np.ndarray:
    """Split thresholds for one feature: distinct quantile cut points."""
    qs = np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], method="lower"))
    return qs


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


class _Tree:
    def __init__(self):
        self.rows: list[dict] = []

    def add(self, **node) -> int:
        node_id = len(self.rows)
        node["node"] = node_id
        self.rows.append(node)
        return node_id


def _histograms(binned: np.ndarray, width: int, weights: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For each of ``weights`` its sums by feature and bin. Few rows are counted for all features at once."""
    n, d = binned.shape
    if n > FEW_ROWS:
        return [np.stack([np.bincount(binned[:, f], weights=w, minlength=width) for f in range(d)]) for w in weights]
    place = (binned + np.arange(d) * width).ravel()
    return [np.bincount(place, weights=np.repeat(w, d), minlength=d * width).reshape(d, width) for w in weights]


def best_split(sums: tuple[np.ndarray, np.ndarray], G: float, H: float, usable: np.ndarray, lam: float,
               min_child: float) -> tuple[float, int, int] | None:
    """Gain, feature and cut of the best split of a node, from its gradients' and hessians' sums by feature and bin."""
    gl, hl = (np.cumsum(s, axis=1)[:, :-1] for s in sums)
    gr, hr = G - gl, H - hl
    ok = (hl >= min_child) & (hr >= min_child) & usable
    if not ok.any():
        return None
    gain = np.where(ok, gl * gl / (hl + lam) + gr * gr / (hr + lam) - G * G / (H + lam), -np.inf)
    f, j = np.unravel_index(np.argmax(gain), gain.shape)
    return (float(gain[f, j]), int(f), int(j)) if gain[f, j] > 1e-12 else None


def _grow(tree: _Tree, binned: np.ndarray, cuts: list[np.ndarray], usable: np.ndarray, g: np.ndarray,
          h: np.ndarray, idx: np.ndarray, depth: int, *, max_depth: int, lam: float,
          min_child: float, eta: float, leaf_out: np.ndarray) -> int:
    g_here, h_here = g[idx], h[idx]
    G, H = g_here.sum(), h_here.sum()
    best = None
    # Two children need twice the least hessian; the margin is for rounding.
    if depth < max_depth and len(idx) > 1 and H >= 1.999 * min_child:
        sums = _histograms(binned[idx], usable.shape[1] + 1, (g_here, h_here))
        best = best_split(sums, G, H, usable, lam, min_child)
    if best is None:
        value = -G / (H + lam) * eta
        leaf_out[idx] = value
        return tree.add(feature=None, threshold=None, left_id=None, right_id=None,
                        leaf_value=float(value), gain=None, cover=float(H), rows=len(idx))
    gain, f, j = best
    node_id = tree.add(feature=f, threshold=float(cuts[f][j]), left_id=None, right_id=None,
                       leaf_value=None, gain=gain, cover=float(H), rows=len(idx))
    go_left = binned[idx, f] <= j
    left = _grow(tree, binned, cuts, usable, g, h, idx[go_left], depth + 1, max_depth=max_depth,
                 lam=lam, min_child=min_child, eta=eta, leaf_out=leaf_out)
    right = _grow(tree, binned, cuts, usable, g, h, idx[~go_left], depth + 1, max_depth=max_depth,
                  lam=lam, min_child=min_child, eta=eta, leaf_out=leaf_out)
    tree.rows[node_id]["left_id"] = left
    tree.rows[node_id]["right_id"] = right
    return node_id


def grow_tree(binned: np.ndarray, cuts: list[np.ndarray], usable: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int = 0,
              **settings: float) -> tuple[list[dict], np.ndarray]:
    """The nodes of one tree whose root is at ``depth``, and the leaf value of each row."""
    tree, leaf = _Tree(), np.zeros(len(binned))
    _grow(tree, binned, cuts, usable, g, h, np.arange(len(binned)), depth, leaf_out=leaf, **settings)
    return tree.rows, leaf


def fit(x: np.ndarray, y: np.ndarray, *, rounds: int = 10, max_depth: int = 20,
        eta: float = 1.0, lam: float = 1.0, min_child: float = 1.0,
        bins: int = 256) -> tuple[list[dict], list[float]]:
    """Fit boosted trees to features ``x`` (float32-representable) and 0/1 labels
    ``y``. Returns node rows (with ``tree``) and the training error after each round."""
    x = x.astype(np.float32).astype(np.float64)
    n, d = x.shape
    cuts = [_candidates(x[:, f], bins) for f in range(d)]
    # Bin b of a value: the number of cut points strictly below it, so that
    # "bin <= j" is exactly "x <= cuts[j]".
    binned = np.empty((n, d), dtype=np.int32)
    for f in range(d):
        binned[:, f] = np.searchsorted(cuts[f], x[:, f], side="left")
    # The cut points that each feature has, of as many as the one with most.
    usable = np.arange(max(map(len, cuts))) < np.array([[len(c)] for c in cuts])
    margin = np.zeros(n)
    nodes, errors = [], []
    for t in range(rounds):
        p = _sigmoid(margin)
        tree, leaf = grow_tree(binned, cuts, usable, p - y, p * (1.0 - p), max_depth=max_depth, lam=lam,
                               min_child=min_child, eta=eta)
        margin += leaf
        errors.append(float(np.mean((_sigmoid(margin) > 0.5).astype(int) != y)))
        for row in tree:
            row["tree"] = t
            nodes.append(row)
    return nodes, errors
