"""Weak learners: fitted stumps and trees, their Spark expressions and their fits.

A fitted learner is a small record held on the Spark driver. Applying it to a
table compiles it to a nested ``when`` expression over the ``features`` array,
so scoring is a projection that stays inside whole-stage code generation and
never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boostwise.operators import search as S
from boostwise.operators.training import Grown, TrainingTable, grow, train_together


def _x(j: int, features: str = "features") -> Column:
    return F.col(features).getItem(int(j))


# ---------------------------------------------------------------- stumps


@dataclass
class ClassStump:
    """Classification stump (feature, threshold, polarity) under one of three rules."""

    kind: str
    feature: int
    threshold: float
    polarity: int
    error: float

    def to_column(self, features: str = "features") -> Column:
        x, t = _x(self.feature, features), F.lit(float(self.threshold))
        one, zero = F.lit(1), F.lit(0)
        if self.kind == S.STUMP_ZERO_BELOW:
            if self.polarity == 1:
                return F.when(x < t, zero).otherwise(one)
            return F.when(x > t, zero).otherwise(one)
        if self.kind == S.STUMP_COMPLEMENT:
            if self.polarity == 1:
                return F.when(x < t, zero).otherwise(one)
            return F.when(x >= t, zero).otherwise(one)
        if self.kind == S.STUMP_ONE_BELOW:
            if self.polarity == 1:
                return F.when(x < t, one).otherwise(zero)
            return F.when(x > t, one).otherwise(zero)
        raise ValueError(self.kind)

    def as_row(self) -> dict:
        return {
            "feature": self.feature,
            "threshold": self.threshold,
            "polarity": self.polarity,
            "error": self.error,
        }


def as_tree(learner: ClassStump | RegressionStump | Tree) -> tuple[dict[int, tuple[int, float]], dict[int, float]]:
    """Splits (x <= threshold goes left) and node values of any learner."""
    if isinstance(learner, Tree):
        return learner.splits, learner.values
    if learner.feature is None:
        return {}, {1: learner.left_value}
    if isinstance(learner, RegressionStump):
        left, right, at_threshold = learner.left_value, learner.right_value, False
    else:
        below = 1.0 if (learner.kind == S.STUMP_ONE_BELOW) == (learner.polarity == 1) else 0.0
        left, right = below, 1.0 - below
        at_threshold = learner.polarity == -1 and learner.kind != S.STUMP_COMPLEMENT
    # x < t holds for the same doubles as x <= the double before t.
    threshold = learner.threshold if at_threshold else float(np.nextafter(learner.threshold, -np.inf))
    return {1: (learner.feature, threshold)}, {2: left, 3: right}


def _fit_alone(rows: DataFrame, kind: str, depth: int, target: Column, weight: Column | None, only: int | None = None) -> Grown:
    """One learner on all ``rows``, which need no key."""
    data = rows.select(F.lit(0).alias("id"), "features", target.cast("double").alias("label"), (F.lit(1.0) if weight is None else weight).alias("w"))
    with TrainingTable(data, [F.lit(True)], [F.lit(False)], F.col("w"), key=F.xxhash64("features", "label")) as table:
        return train_together(table, [grow(table.ranges, kind, depth, 0, lambda own: (own.label, own.weight), only=only)])[0]


def fit_class_stump(rows: DataFrame, kind: str, label: Column, weight: Column | None = None) -> ClassStump:
    """Least weighted-error stump over every feature and observed value."""
    return class_stump(kind, _fit_alone(rows, kind, 1, label, weight))


def class_stump(kind: str, found: Grown) -> ClassStump:
    cut = found.splits[1]
    return ClassStump(kind, cut.feature, cut.threshold, cut.polarity, cut.score)


@dataclass
class RegressionStump:
    """Squared-error stump: left (x < t) and right side means; a single mean when constant."""

    feature: int | None
    threshold: float | None
    left_value: float
    right_value: float

    def to_column(self, features: str = "features") -> Column:
        if self.feature is None:
            return F.lit(float(self.left_value))
        return F.when(
            _x(self.feature, features) < F.lit(float(self.threshold)), F.lit(float(self.left_value))
        ).otherwise(F.lit(float(self.right_value)))

    def as_row(self) -> dict:
        return {
            "feature": self.feature,
            "threshold": self.threshold,
            "left_value": self.left_value,
            "right_value": self.right_value,
        }


def fit_regression_stump(rows: DataFrame, target: Column, only_feature: int | None = None) -> RegressionStump:
    """Least-squares stump on ``target``; left is x < t and empty sides are skipped."""
    return regression_stump(_fit_alone(rows, S.SSE_STUMP, 1, target, None, only_feature))


def regression_stump(found: Grown) -> RegressionStump:
    """Both sides' means; one mean where no feature has two values."""
    if 1 not in found.splits:
        mean = float(found.sums[1][1] / found.sums[1][0])
        return RegressionStump(None, None, mean, mean)
    cut, (left, right) = found.splits[1], (found.sums[2], found.sums[3])
    return RegressionStump(cut.feature, cut.threshold, float(left[1] / left[0]), float(right[1] / right[0]))


# ---------------------------------------------------------------- trees


@dataclass
class Tree:
    """Binary tree: node n has children 2n (x <= t) and 2n+1; leaves carry values."""

    splits: dict[int, tuple[int, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaves(self) -> list[int]:
        return [n for n in self.values if n not in self.splits]

    def to_column(self, features: str = "features", leaf_values: dict[int, float] | None = None) -> Column:
        vals = leaf_values if leaf_values is not None else self.values

        def build(n: int) -> Column:
            if n in self.splits:
                j, t = self.splits[n]
                return F.when(_x(j, features) <= F.lit(float(t)), build(2 * n)).otherwise(build(2 * n + 1))
            return F.lit(float(vals[n]))

        return build(1)

    def rows(self) -> list[dict]:
        out = []
        for n in sorted(self.values):
            if n in self.splits:
                j, t = self.splits[n]
                out.append({"node": n, "feature": j, "threshold": float(t), "value": float(self.values[n])})
            else:
                out.append({"node": n, "feature": None, "threshold": None, "value": float(self.values[n])})
        return out


def tree_of(kind: str, found: Grown, offset: float = 0.0) -> Tree:
    """A fitted tree: leaves take the weighted majority (a tie goes to class 0), or the weighted mean plus ``offset``."""
    value = (lambda sums: float(sums[0] > sums[1])) if kind == S.GINI_TREE else (lambda sums: float(sums[1] / sums[0]) + offset)
    return Tree({n: (cut.feature, cut.threshold) for n, cut in found.splits.items()}, {n: value(sums) for n, sums in found.sums.items()})


def grow_tree(rows: DataFrame, kind: str, max_depth: int, target: Column,
              weight: Column | None = None, target_offset: float = 0.0) -> Tree:
    """Grow a tree level by level on all rows.

    ``kind`` is ``GINI_TREE`` (0/1 target, weighted-majority leaves) or
    ``SSE_TREE`` (weighted-mean leaves; ``target_offset`` is added back when
    the caller centred the target). Growth stops at ``max_depth``, at a pure
    node or when no feature has two distinct values in the node.
    """
    return tree_of(kind, _fit_alone(rows, kind, max_depth, target, weight), target_offset)


def tree_training_error(found: Grown) -> float:
    """Weighted misclassification rate of a Gini tree on its own training rows."""
    leaves = [sums for n, sums in found.sums.items() if n not in found.splits]
    wrong = sum(float(sums[1] if sums[0] > sums[1] else sums[0]) for sums in leaves)
    total = sum(float(sums[0] + sums[1]) for sums in leaves)
    return wrong / total if total > 0 else 0.0
