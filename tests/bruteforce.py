"""Slow, obviously-correct single-machine versions of the learners, for tests.

Each function rescans every candidate, exactly as the rules are stated, so
the distributed search can be checked against it on small inputs.
"""

from __future__ import annotations

import math

import numpy as np

DIGITS = 9


def _key(x: float) -> float:
    return round(float(x), DIGITS)


def class_stump_output(kind: str, polarity: int, x: np.ndarray, t: float) -> np.ndarray:
    if kind == "zero_below":
        return np.where(x < t, 0, 1) if polarity == 1 else np.where(x > t, 0, 1)
    if kind == "complement":
        return np.where(x < t, 0, 1) if polarity == 1 else np.where(x >= t, 0, 1)
    if kind == "one_below":
        return np.where(x < t, 1, 0) if polarity == 1 else np.where(x > t, 1, 0)
    raise ValueError(kind)


def best_class_stump(X: np.ndarray, y: np.ndarray, w: np.ndarray, kind: str) -> tuple[int, float, int, float]:
    """(feature, threshold, polarity, error): least weighted error, ties to lowest j, t, then +1."""
    best = None
    total = w.sum()
    for j in range(X.shape[1]):
        for t in np.unique(X[:, j]):
            for p in (1, -1):
                err = w[class_stump_output(kind, p, X[:, j], t) != y].sum() / total
                key = (_key(err), j, t, 0 if p == 1 else 1)
                if best is None or key < best[0]:
                    best = (key, (j, float(t), p, float(err)))
    return best[1]


def best_regression_stump(X: np.ndarray, r: np.ndarray) -> tuple[int | None, float | None, float, float]:
    """Least squared error stump; left is x < t; empty sides skipped; one mean leaf if none."""
    best = None
    scale = float(((r - r.mean()) ** 2).sum()) or 1.0
    for j in range(X.shape[1]):
        for t in np.unique(X[:, j]):
            left = X[:, j] < t
            if left.all() or not left.any():
                continue
            sse = ((r[left] - r[left].mean()) ** 2).sum() + ((r[~left] - r[~left].mean()) ** 2).sum()
            key = (_key(sse / scale), j, t)
            if best is None or key < best[0]:
                best = (key, (j, float(t), float(r[left].mean()), float(r[~left].mean())))
    if best is None:
        m = float(r.mean())
        return None, None, m, m
    return best[1]


def grow_tree(X: np.ndarray, t: np.ndarray, w: np.ndarray, max_depth: int, criterion: str) -> dict[int, tuple]:
    """Tree as {node: (feature, threshold, value)}; leaves have feature and threshold None.

    ``criterion`` is "gini" (0/1 target, weighted-majority leaves, ties 0) or
    "sse" (weighted-mean leaves). Thresholds are midpoints of adjacent values
    in the node, left is x <= threshold, and ties go to the lowest feature,
    then threshold. Growth stops at the depth limit, at a pure node or when
    no feature has two distinct values.
    """
    out: dict[int, tuple] = {}

    def value(mask):
        if criterion == "gini":
            a = w[mask & (t == 1)].sum()
            b = w[mask & (t == 0)].sum()
            return 1.0 if a > b else 0.0
        return float((w[mask] * t[mask]).sum() / w[mask].sum())

    def impurity(mask):
        ww = w[mask]
        if criterion == "gini":
            total = ww.sum()
            if total == 0:
                return 0.0
            p = w[mask & (t == 1)].sum() / total
            return total * (1 - p * p - (1 - p) * (1 - p))
        tt = t[mask]
        m = (ww * tt).sum() / ww.sum()
        return float((ww * (tt - m) ** 2).sum())

    def pure(mask):
        if criterion == "gini":
            return w[mask & (t == 1)].sum() == 0 or w[mask & (t == 0)].sum() == 0
        return np.unique(t[mask]).size <= 1

    def grow(node, mask, depth):
        v = value(mask)
        if depth == max_depth or pure(mask):
            out[node] = (None, None, v)
            return
        parent = impurity(mask) or 1.0
        best = None
        for j in range(X.shape[1]):
            vals = np.unique(X[mask, j])
            for a, b in zip(vals[:-1], vals[1:]):
                thr = (a + b) / 2.0
                if thr == b:
                    thr = a
                left = mask & (X[:, j] <= thr)
                right = mask & ~(X[:, j] <= thr)
                crit = (impurity(left) + impurity(right)) / parent
                key = (_key(crit), j, thr)
                if best is None or key < best[0]:
                    best = (key, j, float(thr), left, right)
        if best is None:
            out[node] = (None, None, v)
            return
        _, j, thr, left, right = best
        out[node] = (j, thr, v)
        grow(2 * node, left, depth + 1)
        grow(2 * node + 1, right, depth + 1)

    grow(1, np.ones(len(t), dtype=bool), 0)
    return out


def tree_predict(tree: dict[int, tuple], X: np.ndarray) -> np.ndarray:
    out = np.empty(len(X))
    for i, row in enumerate(X):
        n = 1
        while tree[n][0] is not None:
            j, thr, _ = tree[n]
            n = 2 * n if row[j] <= thr else 2 * n + 1
        out[i] = tree[n][2]
    return out


def alpha(rule: str, e: float, eps: float = 1e-10) -> float | None:
    if rule == "full":
        e = eps if e == 0 else e
        return math.log((1 - e) / e)
    if rule == "smoothed":
        return 0.5 * math.log((1 - e + eps) / (e + eps))
    if rule == "floor":
        e = eps if e == 0 else e
        return 0.5 * math.log((1 - e) / e)
    if rule == "clip":
        e = min(max(e, eps), 1 - eps)
        return 0.5 * math.log((1 - e) / e)
    if rule == "guarded":
        if e > 0.5:
            return None
        return 1.0 if e == 0 else 0.5 * math.log((1 - e + eps) / (e + eps))
    raise ValueError(rule)
