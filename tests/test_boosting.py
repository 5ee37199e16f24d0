"""Boosting estimators against single-machine loops written from the rules they implement."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from boostwise.operators import search as S, training
from boostwise.operators.boosting import (
    AdaBoostPlan, GBMPlan, Losses, RegressorPlan, fit_adaboost, fit_adaboost_regressor, fit_gbm, fit_models, weighted_median,
)
from boostwise.operators.training import Forest, Measure, TrainingTable, train_together


def dataset(spark, X, y, is_test, partitions=4):
    rows = [(i, [float(v) for v in X[i]], int(y[i]) if float(y[i]).is_integer() else float(y[i]), bool(is_test[i]))
            for i in range(len(y))]
    label_type = "INT" if all(float(v).is_integer() for v in y) else "DOUBLE"
    df = spark.createDataFrame(rows, f"id BIGINT, features ARRAY<DOUBLE>, label {label_type}, is_test BOOLEAN")
    return df.repartition(partitions)


def classification_data(seed, n=90, d=3):
    rng = np.random.default_rng(seed)
    X = rng.integers(0, 7, size=(n, d)).astype(float)
    y = ((X[:, 0] + X[:, 1] + rng.integers(-2, 3, size=n)) > 6).astype(int)
    is_test = rng.uniform(size=n) < 0.3
    return X, y, is_test


def adaboost_loop(X, y, is_test, rounds, learner, depth, kind, rule, reweight, vote):
    tr = ~is_test
    Xt, yt = X[tr], y[tr]
    w = np.full(tr.sum(), 1.0 / tr.sum())
    alphas, outputs, rows = [], [], []
    for _ in range(rounds):
        if learner == "stump":
            j, t, p, e = bf.best_class_stump(Xt, yt, w, kind)
            h_all = bf.class_stump_output(kind, p, X[:, j], t)
        else:
            tree = bf.grow_tree(Xt, yt.astype(float), w, depth, "gini")
            h_all = bf.tree_predict(tree, X).astype(int)
            e = w[h_all[tr] != yt].sum() / w.sum()
        a = bf.alpha(rule, e)
        if a is None:
            break
        h = h_all[tr]
        if reweight == "margin":
            w = w * np.exp(-a * (2 * yt - 1) * (2 * h - 1))
        else:
            w = w * np.exp(a * (h != yt))
        w = w / w.sum()
        alphas.append(a)
        outputs.append(h_all)
        hs = np.array(outputs)
        al = np.array(alphas)[:, None]
        margin = (al * (2 * hs - 1)).sum(axis=0)
        votes = (al * hs).sum(axis=0)
        if vote == "sign":
            pred = (margin > 0).astype(int)
        elif vote == "majority":
            pred = (votes >= 0.5 * al.sum()).astype(int)
        else:
            pred = (votes > 0).astype(int)
        rows.append({"error": e, "alpha": a, "train_error": (pred[tr] != y[tr]).mean(),
                     "test_error": (pred[~tr] != y[~tr]).mean() if (~tr).any() else None})
    return rows


@pytest.mark.parametrize("kind,rule,reweight,vote", [
    (S.STUMP_ZERO_BELOW, "floor", "margin", "majority"),
    (S.STUMP_COMPLEMENT, "smoothed", "margin", "sign"),
    (S.STUMP_ONE_BELOW, "full", "misses", "sign"),
])
def test_stump_adaboost_matches_loop(spark, kind, rule, reweight, vote):
    X, y, is_test = classification_data(3)
    model, final = fit_adaboost(dataset(spark, X, y, is_test), 4, learner="stump", stump_kind=kind,
                                alpha_rule=rule, reweight=reweight, vote=vote)
    final.unpersist()
    want = adaboost_loop(X, y, is_test, 4, "stump", 1, kind, rule, reweight, vote)
    assert len(model.curve) == len(want)
    for got, exp in zip(model.curve, want):
        for k in ("error", "alpha", "train_error", "test_error"):
            assert got[k] == pytest.approx(exp[k], rel=1e-9, abs=1e-12), k


@pytest.mark.parametrize("depth,rule,vote", [(1, "clip", "sign"), (2, "floor", "majority"), (3, "clip", "any"),
                                             (2, "guarded", "sign")])
def test_tree_adaboost_matches_loop(spark, depth, rule, vote):
    X, y, is_test = classification_data(8, n=100)
    model, final = fit_adaboost(dataset(spark, X, y, is_test), 5, learner="tree", max_depth=depth,
                                alpha_rule=rule, reweight="margin", vote=vote)
    scored = {r["id"]: r["prediction"] for r in final.collect()}
    final.unpersist()
    want = adaboost_loop(X, y, is_test, 5, "tree", depth, None, rule, "margin", vote)
    assert len(model.curve) == len(want)
    for got, exp in zip(model.curve, want):
        for k in ("error", "alpha", "train_error", "test_error"):
            assert got[k] == pytest.approx(exp[k], rel=1e-9, abs=1e-12), k
    # The model's own expression scores rows exactly as the carried state does.
    df = dataset(spark, X, y, is_test)
    again = {r["id"]: r["p"] for r in df.select("id", model.predict_column().alias("p")).collect()}
    assert again == scored


def test_perfect_learner_does_not_stop_training(spark):
    X = np.array([[0.0], [1.0], [2.0], [3.0]] * 5)
    y = (X[:, 0] >= 2).astype(int)
    model, final = fit_adaboost(dataset(spark, X, y, np.zeros(len(y), bool)), 3, learner="stump",
                                stump_kind=S.STUMP_ONE_BELOW, alpha_rule="full", reweight="misses", vote="sign")
    final.unpersist()
    assert [r["error"] for r in model.curve] == [0.0, 0.0, 0.0]
    assert model.curve[0]["alpha"] == pytest.approx(math.log((1 - 1e-10) / 1e-10))


def gbm_loop(X, y, is_test, rounds, nu, learner, depth):
    tr = ~is_test
    F_ = np.full(len(y), y[tr].mean(), dtype=float)
    rows = []
    for _ in range(rounds):
        r = y - F_
        if learner == "stump":
            j, t, left, right = bf.best_regression_stump(X[tr], r[tr])
            h = np.full(len(y), left) if j is None else np.where(X[:, j] < t, left, right)
        else:
            tree = bf.grow_tree(X[tr], r[tr], np.ones(tr.sum()), depth, "sse")
            h = bf.tree_predict(tree, X)
        F_ = F_ + nu * h
        pred = (F_ >= 0.5).astype(int)
        rows.append({"train_mse": ((y[tr] - F_[tr]) ** 2).mean(), "train_error": (pred[tr] != y[tr]).mean(),
                     "test_error": (pred[~tr] != y[~tr]).mean()})
    return rows


@pytest.mark.parametrize("learner,depth", [("stump", 1), ("tree", 1), ("tree", 3)])
def test_gbm_classifier_matches_loop(spark, learner, depth):
    X, y, is_test = classification_data(5, n=80)
    model, final = fit_gbm(dataset(spark, X, y, is_test), 6, 0.3, learner=learner, max_depth=depth)
    final.unpersist()
    want = gbm_loop(X, y.astype(float), is_test, 6, 0.3, learner, depth)
    for got, exp in zip(model.curve, want, strict=True):
        for k in ("train_mse", "train_error", "test_error"):
            assert got[k] == pytest.approx(exp[k], rel=1e-9, abs=1e-12), k


def test_gbm_training_mse_never_rises(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(120, 3))
    y = X[:, 0] * 3 + np.sin(X[:, 1]) + rng.normal(0, 0.2, 120)
    model, final = fit_gbm(dataset(spark, X, y, np.zeros(120, bool)), 8, 0.5, learner="tree", max_depth=2,
                           class_threshold=None)
    final.unpersist()
    mses = [r["train_mse"] for r in model.curve]
    assert all(b <= a + 1e-12 for a, b in zip(mses, mses[1:]))


def test_gbm_resume_continues_to_the_same_model(spark):
    X, y, is_test = classification_data(12, n=70)
    data = dataset(spark, X, y, is_test)
    whole, s1 = fit_gbm(data, 6, 0.2, learner="tree", max_depth=2)
    s1.unpersist()
    first, state = fit_gbm(data, 3, 0.2, learner="tree", max_depth=2, keep_features=True)
    resumed, s2 = fit_gbm(data, 6, 0.2, learner="tree", max_depth=2, resume=first)
    state.unpersist()
    s2.unpersist()
    assert [r["round"] for r in resumed.curve] == list(range(1, 7))
    for a, b in zip(whole.curve, resumed.curve):
        assert a["train_mse"] == pytest.approx(b["train_mse"], rel=1e-12)


def regressor_loop(X, y, is_test, rounds, depth, update):
    tr = ~is_test
    Xt, yt = X[tr], y[tr]
    n = tr.sum()
    w = np.full(n, 1.0 / n)
    weights, outputs, rows = [], [], []
    for _ in range(rounds):
        tree = bf.grow_tree(Xt, yt, w, depth, "sse")
        h = bf.tree_predict(tree, X)
        err = np.abs(yt - h[tr])
        mx = err.max() if err.max() > 0 else 1e-10
        L = err / mx
        e = min(max((w * L).sum() / w.sum(), 1e-10), 1 - 1e-10)
        if update == "exp":
            a = 0.5 * math.log((1 - e) / e)
            w = w * np.exp(a * L)
        else:
            beta = e / (1 - e)
            a = math.log(1 / beta)
            w = w * beta ** (1 - L)
        w = w / w.sum() if w.sum() > 0 else np.full(n, 1.0 / n)
        weights.append(a)
        outputs.append(h)
        acc = (np.array(weights)[:, None] * np.array(outputs)).sum(axis=0)
        total = sum(weights)
        if update == "exp":
            pred = acc / total if total > 0 else acc
        else:
            pred = acc / total
        rows.append({"learner_weight": a, "train_mse": ((y[tr] - pred[tr]) ** 2).mean(),
                     "test_mse": ((y[~tr] - pred[~tr]) ** 2).mean()})
    return rows


@pytest.mark.parametrize("update", ["exp", "r2"])
def test_adaboost_regressor_matches_loop(spark, update):
    rng = np.random.default_rng(4)
    X = rng.integers(0, 9, size=(90, 3)).astype(float)
    y = 50 + 4 * X[:, 0] - 3 * X[:, 2] + rng.normal(0, 2, 90)
    is_test = rng.uniform(size=90) < 0.3
    model, final = fit_adaboost_regressor(dataset(spark, X, y, is_test), 4, 2, update=update)
    final.unpersist()
    want = regressor_loop(X, y, is_test, 4, 2, update)
    for got, exp in zip(model.curve, want, strict=True):
        for k in ("learner_weight", "train_mse", "test_mse"):
            assert got[k] == pytest.approx(exp[k], rel=1e-7), k


def test_weighted_median_picks_the_smallest_output_reaching_half_the_weight(spark):
    df = spark.createDataFrame([([3.0, 1.0, 2.0],), ([5.0, 5.0, 1.0],)], "h ARRAY<DOUBLE>")
    got = [r[0] for r in df.select(weighted_median(F.col("h"), [0.2, 0.3, 0.5])).collect()]
    # Row 1 sorted: 1.0 (0.3), 2.0 (0.5) -> cumulative 0.8 >= 0.5 at 2.0.
    # Row 2 sorted: 1.0 (0.5) -> already half the total.
    assert got == [2.0, 1.0]


def test_resampled_adaboost_r2_stops_on_a_perfect_learner(spark):
    X = np.array([[float(i % 4)] for i in range(40)])
    y = X[:, 0] * 10.0
    model, final = fit_adaboost_regressor(dataset(spark, X, y, np.zeros(40, bool)), 5, 3,
                                          update="r2_resampled", resample_seed=42)
    preds = [r["prediction"] for r in final.collect()]
    final.unpersist()
    assert len(model.learners) == 1 and model.weights == [1.0]
    assert sorted(set(preds)) == [0.0, 10.0, 20.0, 30.0]


def test_gbm_saved_each_round_resumes_to_the_same_model(spark, tmp_path):
    from boostwise.operators.boosting import load_gbm

    X, y, is_test = classification_data(13, n=70)
    data = dataset(spark, X, y, is_test)
    store = str(tmp_path / "rounds")
    assert load_gbm(spark, store) is None
    whole, s1 = fit_gbm(data, 5, 0.3, learner="tree", max_depth=2)
    s1.unpersist()
    _, s2 = fit_gbm(data, 2, 0.3, learner="tree", max_depth=2, store=store)
    s2.unpersist()
    saved = load_gbm(spark, store)
    assert len(saved.learners) == 2 and [r["round"] for r in saved.curve] == [1, 2]
    resumed, s3 = fit_gbm(data, 5, 0.3, learner="tree", max_depth=2, resume=saved, store=store)
    s3.unpersist()
    assert [r["round"] for r in resumed.curve] == [1, 2, 3, 4, 5]
    for a, b in zip(whole.curve, resumed.curve):
        assert a["train_mse"] == pytest.approx(b["train_mse"], rel=1e-12)
        assert a["test_error"] == pytest.approx(b["test_error"], rel=1e-12)
    assert len(load_gbm(spark, store).learners) == 5


def test_gbm_stump_store_round_trips(spark, tmp_path):
    from boostwise.operators.boosting import load_gbm

    X, y, is_test = classification_data(14, n=60)
    store = str(tmp_path / "stumps")
    model, s = fit_gbm(dataset(spark, X, y, is_test), 3, 0.1, learner="stump", store=store)
    s.unpersist()
    loaded = load_gbm(spark, store)
    assert [ln.as_row() for ln in loaded.learners] == [ln.as_row() for ln in model.learners]
    assert loaded.base == model.base


def test_bootstrap_draws_as_many_rows_as_there_are_by_weight(spark):
    n = 3000
    X = np.arange(n, dtype=float)[:, None]
    y = np.where(np.arange(n) % 10 == 0, 100.0, 0.0)

    def steps(table):
        plan = RegressorPlan(1, update="r2_resampled", resample_seed=5)
        one = np.ones(1)
        # After one constant learner a row's weight is exp(-loss): rows labelled 100 weigh e times less.
        forest = Forest(1)
        forest.add({}, {1: 0.0})
        state = Losses(0, "r2_resampled", 0.0, forest, one, 100 * one, 0 * one, -one, 0.0)
        drawn = yield from plan.draw(table, 0, state, n, 1)

        def count(rows):
            label, counts = drawn.target(rows.training(0))
            return np.array([np.nansum(counts), np.nansum(counts[label == 100.0])]), np.zeros(0)

        first, _ = yield Measure(count)
        again, _ = yield Measure(count)
        assert (first == again).all()
        return first

    with TrainingTable(dataset(spark, X, y, np.zeros(n, bool)), [F.lit(True)], [F.lit(False)]) as table:
        (total, rare), = train_together(table, [steps(table)])
    assert total == n
    share = 0.1 * math.exp(-1) / (0.1 * math.exp(-1) + 0.9)
    assert abs(rare - n * share) < 5 * math.sqrt(n * share)


@pytest.mark.parametrize("plan", [
    AdaBoostPlan(9, max_depth=2, vote="majority"),
    AdaBoostPlan(9, learner="stump", alpha_rule="full", reweight="misses"),
    GBMPlan(9, 0.3, max_depth=2),
    RegressorPlan(9, 2, update="r2"),
    RegressorPlan(9, 2, update="exp"),
])
def test_passes_start_from_carried_sums_and_fit_the_same_model(spark, monkeypatch, plan):
    X, y, is_test = classification_data(21, n=400)
    measure, pending = TrainingTable.measure, []

    def watched(table, questions):
        pending.extend(state.forest.size - state.carried for state in table.states.values())
        return measure(table, questions)

    monkeypatch.setattr(TrainingTable, "measure", watched)
    found = []
    for most in (2, 100):
        monkeypatch.setattr(training, "MOST_PENDING", most)
        found.append(fit_models(dataset(spark, X, y, is_test), [plan])[0])
        # A late pass works out no more learners than an early one.
        assert max(pending) < most
        pending.clear()
    assert found[0].learners == found[1].learners
    assert found[0].curve == found[1].curve
