"""Boosting estimators: AdaBoost classifiers, squared-loss gradient boosting and
AdaBoost regressors.

Each estimator is a plan. Plans for one table are fitted together by
``fit_models``: every pass over the rows serves all of them, and each plan names
the rows it learns from and the rows it is tested on, so folds, months or classes
are plans on one table too. The Spark driver keeps the fitted learners; scores
and weights of rows are worked out from these in the pass that needs them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boostwise.functions.alpha import EPS, alpha_for
from boostwise.operators import search as S
from boostwise.operators.learners import (
    RegressionStump,
    Tree,
    as_tree,
    class_stump,
    regression_stump,
    tree_of,
    tree_training_error,
)
from boostwise.operators.training import Features, Forest, Measure, Rows, Steps, TrainingTable, grow, train_together
from boostwise.runtime import map_batches


BASE_COLUMNS = ("id", "features", "label", "is_test")


def forest_of(learners: list) -> Forest:
    """The learners as arrays, for batches of rows."""
    forest = Forest(max([1, *(max(as_tree(ln)[1]).bit_length() - 1 for ln in learners)]))
    for learner in learners:
        forest.add(*as_tree(learner))
    return forest


def _shares(rows: Rows, model: int, *marks: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` and counts over the training and over the test rows of a model."""
    parts = [((bits >> model) & 1).astype(float) for bits in (rows.trains, rows.tests)]
    return np.array([part @ mark for part in parts for mark in (np.ones(len(part)), *marks)])


def _means(sums: np.ndarray, *names: str) -> dict[str, float | None]:
    """Curve values from the result of ``_shares``."""
    half = len(names) + 1
    return {f"{side}_{name}": float(part[n + 1] / part[0]) if part[0] else None
            for side, part in (("train", sums[:half]), ("test", sums[half : 2 * half])) for n, name in enumerate(names)}


def add_scores(rows: DataFrame, scores: dict[str, Any]) -> DataFrame:
    """Add DOUBLE columns; each function gets the features of a batch."""

    def scored(batches):
        import pyarrow as pa

        for batch in batches:
            flat = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            features = Features(flat.reshape(len(batch), -1) if len(batch) else np.zeros((0, 1)))
            found = [pa.array(np.asarray(score(features), float).tolist() if nested(score) else np.asarray(score(features), float)) if len(batch)
                     else pa.array([], pa.list_(pa.float64()) if nested(score) else pa.float64()) for score in scores.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *scores])

    nested = lambda score: isinstance(score, Outputs)
    kinds = [T.StructField(name, T.ArrayType(T.DoubleType()) if nested(score) else T.DoubleType()) for name, score in scores.items()]
    return map_batches(rows, scored, T.StructType([*rows.schema.fields, *kinds]))


@dataclass
class Outputs:
    """Every learner's output for a batch of rows."""

    forest: Forest

    def __call__(self, features: Features) -> np.ndarray:
        return self.forest.outputs(features)


def fit_models(data: DataFrame, plans: list) -> list:
    """Fit all ``plans`` on ``data`` (id, features, label, is_test and what the plans' row choices need).

    Without a choice of its own a plan learns from the rows outside ``is_test``
    and is tested on the others.
    """
    trains = [~F.col("is_test") if plan.trains is None else plan.trains for plan in plans]
    tests = [F.col("is_test") if plan.tests is None else plan.tests for plan in plans]
    with TrainingTable(data, trains, tests) as table:
        return train_together(table, [plan.steps(table, n) for n, plan in enumerate(plans)])


# ============================================================ AdaBoost classifier


VOTE_RULES = ("sign", "majority", "any")


def vote_prediction(rule: str, margin: Column, vote: Column, alpha_sum: float | Column) -> Column:
    """Class from the votes: sign (margin > 0), majority (sum a*h >= sum a / 2) or any (sum a*h > 0)."""
    a = alpha_sum if isinstance(alpha_sum, Column) else F.lit(float(alpha_sum))
    if rule == "sign":
        return (margin > 0).cast("int")
    if rule == "majority":
        return (vote >= F.lit(0.5) * a).cast("int")
    if rule == "any":
        return (vote > 0).cast("int")
    raise ValueError(f"unknown vote rule {rule!r}")


@dataclass
class AdaBoostModel:
    learners: list = field(default_factory=list)
    alphas: list[float] = field(default_factory=list)
    errors: list[float] = field(default_factory=list)
    curve: list[dict] = field(default_factory=list)
    vote: str = "sign"

    @property
    def alpha_sum(self) -> float:
        return float(sum(self.alphas))

    def output_columns(self, features: str = "features") -> list[Column]:
        return [ln.to_column(features).cast("double") for ln in self.learners]

    def margin_column(self, features: str = "features") -> Column:
        """sum(alpha * s(h)), added round by round exactly as training carried it."""
        terms = [F.lit(float(a)) * (F.lit(2.0) * h - 1) for a, h in zip(self.alphas, self.output_columns(features))]
        return _running_sum(F.lit(0.0), terms)

    def vote_column(self, features: str = "features") -> Column:
        """sum(alpha * h), added round by round exactly as training carried it."""
        terms = [F.lit(float(a)) * h for a, h in zip(self.alphas, self.output_columns(features))]
        return _running_sum(F.lit(0.0), terms)

    def predict_column(self, features: str = "features", rule: str | None = None) -> Column:
        return vote_prediction(rule or self.vote, self.margin_column(features), self.vote_column(features), self.alpha_sum)

    def on_batches(self) -> ClassVotes:
        """The model for batches of rows."""
        return ClassVotes(0, "", self.vote, forest_of(self.learners), np.array(self.alphas), 0.0)

    def scored(self, rows: DataFrame, keep_features: bool = False) -> DataFrame:
        """``rows`` (id, features, label, is_test) with margin, vote and prediction."""
        votes = self.on_batches()
        return add_scores(rows.select(*BASE_COLUMNS), {"margin": votes.margin, "vote": votes.votes}).select(
            "id", *(["features"] if keep_features else []), "label", "is_test", "margin", "vote",
            vote_prediction(self.vote, F.col("margin"), F.col("vote"), self.alpha_sum).alias("prediction"))


def _running_sum(start: Column, terms: list[Column]) -> Column:
    """``start`` plus the learner terms, added in round order.

    Training adds one learner's term per round to a carried column, so the
    same left-to-right order gives the very same double for every row: a
    scored table and the trained state agree even at a class threshold.
    """
    acc = start
    for t in terms:
        acc = acc + t
    return acc.cast("double")


@dataclass
class ClassVotes:
    """Weights and votes of an AdaBoost classifier on a batch, from its learners so far."""

    model: int
    reweight: str
    vote: str
    forest: Forest
    alphas: np.ndarray
    log_total: float
    #: Learners whose sums the training rows carry.
    carried: int = 0

    def sums(self) -> dict[str, Callable]:
        """What later rounds need of the learners so far."""
        needed = {"margin": self.reweight == "margin" or self.vote == "sign", "votes": self.vote != "sign", "misses": self.reweight != "margin"}
        return {name: getattr(self, name) for name, used in needed.items() if used}

    def misses(self, own: Rows) -> np.ndarray:
        total = np.full(len(own), own.carried(self.model, "misses", 0.0), float)
        for alpha, output in zip(self.alphas[self.carried :], self.forest.each(own, self.carried)):
            total += alpha * (output != own.label)
        return total

    def target(self, own: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Labels and weights; a weight is exp of its log, rescaled by what the errors so far say of the total."""
        log_weight = -(2 * own.label - 1) * self.margin(own) if self.reweight == "margin" else self.misses(own)
        return own.label, np.exp(log_weight - self.log_total)

    def margin(self, features: Features | np.ndarray) -> np.ndarray:
        features = Features.of(features)
        return self.forest.total(features.carried(self.model, "margin", 0.0), features, self.alphas[:, None] * (2 * self.forest.value - 1), self.carried)

    def votes(self, features: Features | np.ndarray) -> np.ndarray:
        features = Features.of(features)
        return self.forest.total(features.carried(self.model, "votes", 0.0), features, self.alphas[:, None] * self.forest.value, self.carried)

    def classes(self, features: Features | np.ndarray) -> np.ndarray:
        """``vote_prediction`` for a batch of rows."""
        if self.vote == "sign":
            return self.margin(features) > 0
        votes = self.votes(features)
        return votes >= 0.5 * sum(self.alphas.tolist()) if self.vote == "majority" else votes > 0

    def errors(self, rows: Rows) -> np.ndarray:
        return _shares(rows, self.model, (self.classes(rows.features) != rows.label).astype(float))


@dataclass
class AdaBoostPlan:
    """Discrete AdaBoost for 0/1 labels.

    ``reweight='margin'`` multiplies weights by exp(-a s(y) s(h)); ``'misses'`` by
    exp(a) on misclassified rows only (AdaBoost.M1). A rule that rejects a
    learner (``guarded`` with e > 0.5) ends training. Labels other than 0 and 1
    are an error.
    """

    rounds: int
    learner: str = "tree"
    max_depth: int = 1
    stump_kind: str = S.STUMP_ZERO_BELOW
    alpha_rule: str = "floor"
    reweight: str = "margin"
    vote: str = "sign"
    trains: Column | None = None
    tests: Column | None = None

    def steps(self, table: TrainingTable, number: int) -> Steps:
        yield from check_labels(number)
        depth, kind = (1, self.stump_kind) if self.learner == "stump" else (self.max_depth, S.GINI_TREE)
        model, state = AdaBoostModel(vote=self.vote), ClassVotes(number, self.reweight, self.vote, Forest(depth), np.zeros(0), 0.0)
        table.states[number] = state
        for r in range(1, self.rounds + 1):
            found = yield from grow(table.ranges, kind, depth, number, state.target, state.errors if model.curve else None)
            if model.curve:
                model.curve[-1].update(_means(found.extra, "error"))
            learner = class_stump(kind, found) if self.learner == "stump" else tree_of(kind, found)
            e = learner.error if self.learner == "stump" else tree_training_error(found)
            alpha = alpha_for(self.alpha_rule, e)
            if alpha is None:
                return model
            factor = (1 - e) * math.exp(-alpha) + e * math.exp(alpha) if self.reweight == "margin" else (1 - e) + e * math.exp(alpha)
            state.forest.add(*as_tree(learner))
            state.alphas, state.log_total = np.append(state.alphas, alpha), state.log_total + math.log(factor)
            model.learners.append(learner)
            model.alphas.append(alpha)
            model.errors.append(e)
            shape = {"feature": learner.feature, "threshold": learner.threshold, "polarity": learner.polarity} if self.learner == "stump" else {}
            model.curve.append({"round": r, "error": e, "alpha": alpha, **shape})
        if model.curve:
            sums, _ = yield Measure(lambda rows: (state.errors(rows), np.zeros(0)))
            model.curve[-1].update(_means(sums, "error"))
        return model


def check_labels(number: int) -> Steps:
    """End a classifier's training with an error if a training or test label is neither 0 nor 1."""

    def odd(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        used = (((rows.trains | rows.tests) >> number) & 1 == 1) & (rows.label != 0) & (rows.label != 1)
        return np.array([used.sum(), ((rows.trains >> number) & 1).sum()], float), np.zeros(0)

    (wrong, trained), _ = yield Measure(odd)
    if wrong:
        raise ValueError(f"{int(wrong)} rows have a label other than 0 and 1")
    if not trained:
        raise ValueError("there are no rows to learn from")


def fit_adaboost(data: DataFrame, rounds: int, keep_features: bool = False, **settings) -> tuple[AdaBoostModel, DataFrame]:
    """Fit one ``AdaBoostPlan``; returns the model and every row with its margin, vote and prediction."""
    model, = fit_models(data, [AdaBoostPlan(rounds, **settings)])
    return model, model.scored(data, keep_features)


# ============================================================ gradient boosting


@dataclass
class GBMModel:
    base: float
    learning_rate: float
    learners: list = field(default_factory=list)
    curve: list[dict] = field(default_factory=list)
    class_threshold: float | None = 0.5
    #: Squared error that each split of each learner removed, by node.
    gains: list[dict[int, float]] = field(default_factory=list)

    def on_batches(self) -> Scores:
        """The model for batches of rows."""
        return Scores(0, self.base, self.learning_rate, forest_of(self.learners), self.class_threshold, None)

    def scored(self, rows: DataFrame, keep_features: bool = False) -> DataFrame:
        """``rows`` (id, features, label, is_test) with their score and, if the model has classes, prediction."""
        final = add_scores(rows.select(*BASE_COLUMNS), {"score": self.on_batches().score})
        if self.class_threshold is not None:
            final = final.withColumn("prediction", (F.col("score") >= F.lit(float(self.class_threshold))).cast("int"))
        return final if keep_features else final.drop("features")

    def score_column(self, features: str = "features") -> Column:
        """base + sum(nu * h), added round by round exactly as training carried it."""
        terms = [F.lit(float(self.learning_rate)) * ln.to_column(features) for ln in self.learners]
        return _running_sum(F.lit(float(self.base)), terms)

    def predict_column(self, features: str = "features") -> Column:
        """Class 1 iff the score reaches the class threshold."""
        return (self.score_column(features) >= F.lit(float(self.class_threshold))).cast("int")


@dataclass
class Scores:
    """Scores and residuals of a gradient boosting model on a batch, from its learners so far."""

    model: int
    base: float
    rate: float
    forest: Forest
    class_threshold: float | None
    positive: float | None
    #: Learners whose sums the training rows carry.
    carried: int = 0

    def sums(self) -> dict[str, Callable]:
        """What later rounds need of the learners so far."""
        return {"score": self.score}

    def label(self, rows: Rows) -> np.ndarray:
        return rows.label if self.positive is None else (rows.label == self.positive).astype(float)

    def score(self, features: Features | np.ndarray) -> np.ndarray:
        features = Features.of(features)
        return self.forest.total(features.carried(self.model, "score", self.base), features, self.rate * self.forest.value, self.carried)

    def target(self, own: Rows) -> tuple[np.ndarray, np.ndarray]:
        return self.label(own) - self.score(own.features), np.ones(len(own.label))

    def classes(self, features: Features | np.ndarray) -> np.ndarray:
        return self.score(features) >= self.class_threshold

    def errors(self, rows: Rows) -> np.ndarray:
        score, label = self.score(rows.features), self.label(rows)
        wrong = ((score >= self.class_threshold) != label).astype(float) if self.class_threshold is not None else np.zeros(len(label))
        return _shares(rows, self.model, (label - score) ** 2, wrong)


@dataclass
class GBMPlan:
    """Squared-loss gradient boosting from the training mean.

    Each round fits a regression stump (left x < t) or a squared-error tree
    to the residuals y - F and sets F += nu * h. With ``class_threshold`` the
    class is 1 iff F >= threshold, the curve carries error rates too, and labels
    other than 0 and 1 are an error; with ``positive`` rows of that label count
    as 1 and all others as 0. ``resume`` is a model whose training goes on.
    With ``store`` every round's learner and curve point are saved there as soon
    as the round ends (see ``save_gbm_round`` and ``load_gbm``).
    """

    rounds: int
    learning_rate: float
    learner: str = "tree"
    max_depth: int = 1
    class_threshold: float | None = 0.5
    only_feature: int | None = None
    positive: float | None = None
    resume: GBMModel | None = None
    store: str | None = None
    trains: Column | None = None
    tests: Column | None = None

    def steps(self, table: TrainingTable, number: int) -> Steps:
        if self.class_threshold is not None and self.positive is None:
            yield from check_labels(number)
        depth, kind = (1, S.SSE_STUMP) if self.learner == "stump" else (self.max_depth, S.SSE_TREE)
        state = Scores(number, 0.0, self.learning_rate, Forest(depth), self.class_threshold, self.positive)
        model = self.resume
        if model is None:
            (n, total), _ = yield Measure(lambda rows: (_shares(rows, number, state.label(rows))[:2], np.zeros(0)))
            model = GBMModel(base=float(total / n), learning_rate=self.learning_rate, class_threshold=self.class_threshold)
        state.base = model.base
        for learner in model.learners:
            state.forest.add(*as_tree(learner))
        table.states[number] = state
        for r in range(len(model.learners) + 1, self.rounds + 1):
            waits = bool(model.curve) and "train_mse" not in model.curve[-1]
            found = yield from grow(table.ranges, kind, depth, number, state.target, state.errors if waits else None, self.only_feature)
            if waits:
                self.note(model, found.extra)
            learner = regression_stump(found) if self.learner == "stump" else tree_of(kind, found)
            state.forest.add(*as_tree(learner))
            model.learners.append(learner)
            model.gains.append({n: cut.gain(found.sums[n]) for n, cut in found.splits.items()})
            model.curve.append({"round": r, **(learner.as_row() if self.learner == "stump" else {})})
            if self.store is not None or r == self.rounds:
                sums, _ = yield Measure(lambda rows: (state.errors(rows), np.zeros(0)))
                self.note(model, sums)
            if self.store is not None:
                save_gbm_round(table.rows.sparkSession, self.store, model)
        return model

    def note(self, model: GBMModel, sums: np.ndarray) -> None:
        point = _means(sums, "mse", "error")
        model.curve[-1].update({k: v for k, v in point.items() if self.class_threshold is not None or k.endswith("mse")})


def fit_gbm(data: DataFrame, rounds: int, learning_rate: float, keep_features: bool = False, **settings) -> tuple[GBMModel, DataFrame]:
    """Fit one ``GBMPlan``; returns the model and every row with its score and, for classes, its prediction."""
    model, = fit_models(data, [GBMPlan(rounds, learning_rate, **settings)])
    return model, model.scored(data, keep_features)


# One row per stored learner node: a tree's nodes (left is x <= threshold), or a
# stump as node 1 (feature, threshold) with leaves 2 (x < threshold) and 3.
# Node 0 carries the model settings and the round's curve point.
GBM_STORE_SCHEMA = (
    "round INT, kind STRING, node BIGINT, feature INT, threshold DOUBLE, value DOUBLE, "
    "base DOUBLE, learning_rate DOUBLE, class_threshold DOUBLE, "
    "train_mse DOUBLE, test_mse DOUBLE, train_error DOUBLE, test_error DOUBLE"
)
_CURVE_KEYS = ("train_mse", "test_mse", "train_error", "test_error")


def _learner_rows(learner) -> tuple[str, list[dict]]:
    if isinstance(learner, Tree):
        return "tree", learner.rows()
    if learner.feature is None:
        return "stump", [{"node": 1, "feature": None, "threshold": None, "value": learner.left_value}]
    return "stump", [
        {"node": 1, "feature": learner.feature, "threshold": learner.threshold, "value": None},
        {"node": 2, "feature": None, "threshold": None, "value": learner.left_value},
        {"node": 3, "feature": None, "threshold": None, "value": learner.right_value},
    ]


def save_gbm_round(spark, store: str, model: GBMModel) -> None:
    """Write the model's last round to a new folder ``<store>/round_<r>``.

    A round is a handful of rows, so saving every round is cheap; the per-row
    scores are not saved, since they are a projection of the data through the
    model. A round's folder appears only when its write has committed, and an
    existing round is never replaced: saving a round the store already holds
    is an error.
    """
    r = len(model.learners)
    kind, rows = _learner_rows(model.learners[-1])
    point = model.curve[-1]
    meta = {"node": 0, "base": model.base, "learning_rate": model.learning_rate,
            "class_threshold": model.class_threshold, **{k: point.get(k) for k in _CURVE_KEYS}}
    data = [{"round": r, "kind": kind, **row} for row in [meta, *rows]]
    names = [part.strip().split(" ")[0] for part in GBM_STORE_SCHEMA.split(",")]
    frame = spark.createDataFrame([tuple(d.get(n) for n in names) for d in data], GBM_STORE_SCHEMA)
    frame.coalesce(1).write.mode("errorifexists").parquet(f"{store.rstrip('/')}/round_{r:06d}")


def load_gbm(spark, store: str) -> GBMModel | None:
    """The model of the longest run of saved rounds 1..k in ``store``, or None if nothing is saved."""
    try:
        rows = spark.read.schema(GBM_STORE_SCHEMA).parquet(f"{store.rstrip('/')}/round_*").collect()
    except Exception as exc:  # no round saved yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    by_round: dict[int, list] = {}
    for row in rows:
        by_round.setdefault(row["round"], []).append(row)
    k = 0
    while k + 1 in by_round:
        k += 1
    if k == 0:
        return None
    meta0 = next(r for r in by_round[1] if r["node"] == 0)
    model = GBMModel(base=meta0["base"], learning_rate=meta0["learning_rate"],
                     class_threshold=meta0["class_threshold"])
    for r in range(1, k + 1):
        nodes = {row["node"]: row for row in by_round[r]}
        meta = nodes.pop(0)
        kind = meta["kind"]
        if kind == "tree":
            tree = Tree()
            for n, row in nodes.items():
                tree.values[n] = row["value"]
                if row["feature"] is not None:
                    tree.splits[n] = (row["feature"], row["threshold"])
            learner = tree
            point = {"round": r}
        else:
            root = nodes[1]
            if root["feature"] is None:
                learner = RegressionStump(None, None, root["value"], root["value"])
            else:
                learner = RegressionStump(root["feature"], root["threshold"], nodes[2]["value"], nodes[3]["value"])
            point = {"round": r, **learner.as_row()}
        point.update({key: meta[key] for key in _CURVE_KEYS if meta[key] is not None})
        model.learners.append(learner)
        model.curve.append(point)
    return model


# ============================================================ AdaBoost regressors


@dataclass
class AdaBoostRegressorModel:
    update: str
    learners: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    errors: list[float] = field(default_factory=list)
    curve: list[dict] = field(default_factory=list)

    def on_batches(self) -> Losses:
        """The model for batches of rows."""
        none = np.zeros(0)
        return Losses(0, self.update, 0.0, forest_of(self.learners), np.array(self.weights), none, none, none, 0.0)

    def scored(self, rows: DataFrame, keep_features: bool = False, keep_outputs: bool = False) -> DataFrame:
        """``rows`` (id, features, label, is_test) with their prediction."""
        losses = self.on_batches()
        final = add_scores(rows.select(*BASE_COLUMNS), {"prediction": losses.predict, **({"outputs": Outputs(losses.forest)} if keep_outputs else {})})
        return final if keep_features else final.drop("features")

    def outputs_column(self, features: str = "features") -> Column:
        """Every learner's output, in round order."""
        return F.array(*[ln.to_column(features).cast("double") for ln in self.learners]).cast("array<double>")

    def weighted_sum_column(self, features: str = "features") -> Column:
        """sum(a * h), added round by round exactly as training carried it."""
        terms = [F.lit(float(a)) * ln.to_column(features) for a, ln in zip(self.weights, self.learners)]
        return _running_sum(F.lit(0.0), terms)

    def prediction_column(self, features: str = "features") -> Column:
        """Weighted median for the resampled rule, weighted mean otherwise."""
        if self.update == "r2_resampled":
            return weighted_median(self.outputs_column(features), self.weights)
        return mean_prediction(self.update, self.weighted_sum_column(features), float(sum(self.weights)))


def mean_prediction(update: str, acc: Column, weight_sum: float) -> Column:
    """Weighted mean of learner outputs; the exponential rule keeps the sum when the total is <= 0."""
    if update == "exp":
        if weight_sum <= 0:
            return acc
        return acc / F.lit(float(weight_sum))
    if weight_sum == 0:
        return F.lit(None).cast("double")
    return acc / F.lit(float(weight_sum))


def weighted_median(outputs: Column, weights: list[float]) -> Column:
    """Smallest learner output whose cumulative weight reaches half the total.

    ``outputs`` is an array of per-learner outputs in round order; ties in
    output keep round order.
    """
    total = float(sum(weights))
    pairs = F.arrays_zip(
        outputs.alias("h"),
        F.sequence(F.lit(0), F.size(outputs) - 1).alias("m"),
        F.array(*[F.lit(float(a)) for a in weights]).alias("a"),
    )
    ordered = F.array_sort(
        F.transform(pairs, lambda p: F.struct(p["h"].alias("h"), p["m"].alias("m"), p["a"].alias("a")))
    )
    init = F.struct(F.lit(0.0).alias("cum"), F.lit(None).cast("double").alias("med"))
    folded = F.aggregate(
        ordered,
        init,
        lambda acc, p: F.struct(
            (acc["cum"] + p["a"]).alias("cum"),
            F.when(acc["med"].isNull() & (acc["cum"] + p["a"] >= F.lit(0.5 * total)), p["h"])
            .otherwise(acc["med"]).alias("med"),
        ),
    )
    return F.coalesce(folded["med"], F.element_at(ordered, -1)["h"])


def median_of(outputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``weighted_median`` for a batch of rows."""
    order = np.argsort(outputs, axis=1, kind="stable")
    reached = np.cumsum(weights[order], axis=1) >= 0.5 * sum(weights.tolist())
    at = np.where(reached.any(axis=1), reached.argmax(axis=1), outputs.shape[1] - 1)
    return np.take_along_axis(outputs, np.take_along_axis(order, at[:, None], axis=1), axis=1)[:, 0]


@dataclass
class Losses:
    """Weights and predictions of an AdaBoost regressor on a batch, from its learners so far."""

    model: int
    update: str
    centre: float
    forest: Forest
    weights: np.ndarray
    #: Greatest error of each learner, and what its loss adds to the log weight: start plus slope times loss.
    greatest: np.ndarray
    start: np.ndarray
    slope: np.ndarray
    log_total: float
    #: Learners whose sums the training rows carry.
    carried: int = 0

    def sums(self) -> dict[str, Callable]:
        """What later rounds need of the learners so far; a median needs the learners themselves."""
        return {"loss": self.loss, **({} if self.update == "r2_resampled" else {"output": self.output})}

    def loss(self, own: Rows) -> np.ndarray:
        """Log weights before rescaling."""
        total = np.full(len(own), own.carried(self.model, "loss", 0.0), float)
        for n, output in enumerate(self.forest.each(own, self.carried), self.carried):
            total += self.start[n] + self.slope[n] * (np.abs(own.label - output) / self.greatest[n])
        return total

    def output(self, features: Features) -> np.ndarray:
        return self.forest.total(features.carried(self.model, "output", 0.0), features, self.weights[:, None] * self.forest.value, self.carried)

    def row_weight(self, own: Rows) -> np.ndarray:
        return np.exp(self.loss(own) - self.log_total)

    def target(self, own: Rows) -> tuple[np.ndarray, np.ndarray]:
        return own.label - self.centre, self.row_weight(own)

    def predict(self, features: Features | np.ndarray) -> np.ndarray:
        features = Features.of(features)
        if self.update == "r2_resampled":
            return median_of(self.forest.outputs(features), self.weights)
        total, total_weight = self.output(features), sum(self.weights.tolist())
        if total_weight > 0 or self.update != "exp":
            return total / total_weight if total_weight else np.full(len(total), np.nan)
        return total

    def errors(self, rows: Rows) -> np.ndarray:
        return _shares(rows, self.model, (rows.label - self.predict(rows.features)) ** 2)


@dataclass
class Bootstrap:
    """Draws rows with replacement by weight: so many in each partition, then by prefix sums of its weights.

    The draws of all partitions add up to the number asked for. A partition
    keeps its rows in order, so each pass draws the same ones.
    """

    base: Losses
    drawn: list[int]
    totals: list[float]
    seed: tuple[int, int]
    left: int | None = None

    def target(self, own: Rows) -> tuple[np.ndarray, np.ndarray]:
        from pyspark import TaskContext

        target, weight = self.base.target(own)
        if not len(weight):
            return target, weight
        if self.left is None:
            part = TaskContext.get().partitionId()
            self.random, self.left, self.rest = np.random.default_rng([*self.seed, part]), self.drawn[part], self.totals[part]
        total = weight.sum()
        last = self.rest - total <= 1e-9 * self.rest
        here = self.left if last else int(self.random.binomial(self.left, min(1.0, total / self.rest)))
        counts = self.random.multinomial(here, weight / total).astype(float) if here else np.zeros(len(weight))
        self.left, self.rest = self.left - here, self.rest - total
        return target, np.where(counts > 0, counts, np.nan)


@dataclass
class RegressorPlan:
    """AdaBoost regressors with linear loss L = |y - h| / max |y - h|.

    ``update='exp'``: e clipped to [eps, 1-eps], a = 0.5 ln((1-e)/e),
    w *= exp(a L), prediction sum(a h) / sum(a).
    ``update='r2'``: beta = e / (1-e) with e clipped, w *= beta^(1-L),
    learner weight ln(1/beta) (may be negative); never stops.
    ``update='r2_resampled'``: Drucker's AdaBoost.R2. Each tree is fitted on
    a weighted bootstrap of as many rows as there are; training stops at
    e >= 0.5 (that learner is dropped unless it is the first) or e = 0 (kept
    with weight 1); prediction is the weighted median.
    """

    rounds: int
    max_depth: int = 3
    update: str = "r2"
    resample_seed: int | None = None
    trains: Column | None = None
    tests: Column | None = None

    def steps(self, table: TrainingTable, number: int) -> Steps:
        (n, total), _ = yield Measure(lambda rows: (_shares(rows, number, rows.label)[:2], np.zeros(0)))
        centre, none = float(total / n), np.zeros(0)
        state = Losses(number, self.update, centre, Forest(self.max_depth), none, none, none, none, math.log(n))
        model = AdaBoostRegressorModel(update=self.update)
        table.states[number] = state
        for r in range(1, self.rounds + 1):
            target = state.target
            if self.update == "r2_resampled":
                target = (yield from self.draw(table, number, state, int(n), r)).target
            found = yield from grow(table.ranges, S.SSE_TREE, self.max_depth, number, target, state.errors if model.curve else None)
            if model.curve:
                model.curve[-1].update(_means(found.extra, "mse"))
            tree = tree_of(S.SSE_TREE, found, centre)
            e, greatest, log_total = yield from self.loss(number, state, tree)
            update, stop = self.update, False
            if update == "r2_resampled":
                if e >= 0.5 and r > 1:
                    return model
                # A perfect learner ends the fit; a first learner that is too weak is all there is.
                stop = e <= 0 or e >= 0.5
            else:
                e = min(max(e, EPS), 1 - EPS)
            weight = 1.0 if stop else 0.5 * math.log((1 - e) / e) if update == "exp" else math.log((1 - e) / e)
            start, slope = (0.0, weight) if update == "exp" else (-weight, weight)
            state.forest.add(*as_tree(tree))
            state.weights = np.append(state.weights, weight)
            state.greatest, state.start, state.slope = (np.append(a, b) for a, b in
                                                        ((state.greatest, greatest), (state.start, start), (state.slope, slope)))
            state.log_total = log_total
            model.learners.append(tree)
            model.weights.append(weight)
            model.errors.append(e)
            model.curve.append({"round": r, "error": e, "learner_weight": weight})
            if stop:
                break
        sums, _ = yield Measure(lambda rows: (state.errors(rows), np.zeros(0)))
        model.curve[-1].update(_means(sums, "mse"))
        return model

    def draw(self, table: TrainingTable, number: int, state: Losses, n: int, r: int) -> Steps:
        def read(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
            from pyspark import TaskContext

            sums = np.zeros(table_parts)
            sums[TaskContext.get().partitionId()] = state.row_weight(rows.training(number)).sum()
            return sums, np.zeros(0)

        table_parts = table.parts
        sums, _ = yield Measure(read)
        seed = (self.resample_seed or 0, r)
        drawn = np.random.default_rng(seed).multinomial(n, sums / sums.sum())
        return Bootstrap(state, drawn.tolist(), sums.tolist(), seed)

    def loss(self, number: int, state: Losses, tree: Tree) -> Steps:
        """Weighted loss and greatest error of a new learner, and the log of the total weight."""
        newest = forest_of([tree])

        def read(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
            own = rows.training(number)
            if not len(own):
                return np.zeros(2), np.zeros(1)
            error, weight = np.abs(own.label - newest.outputs(own)[:, 0]), state.row_weight(own)
            return np.array([weight @ error, weight.sum()]), np.array([-error.max()])

        (missed, total), (least,) = yield Measure(read)
        greatest = max(-float(least), 0.0) or EPS
        return float(missed / greatest / total), greatest, state.log_total + math.log(total)


def fit_adaboost_regressor(data: DataFrame, rounds: int, max_depth: int = 3, keep_outputs: bool = False,
                           keep_features: bool = False, **settings) -> tuple[AdaBoostRegressorModel, DataFrame]:
    """Fit one ``RegressorPlan``; returns the model and every row with its prediction and, if asked, all learners' outputs."""
    model, = fit_models(data, [RegressorPlan(rounds, max_depth, **settings)])
    return model, model.scored(data, keep_features, keep_outputs or model.update == "r2_resampled")
