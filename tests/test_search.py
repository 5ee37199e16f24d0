"""The distributed split search against brute-force rescans of every candidate."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from boostwise.operators import search as S
from boostwise.operators import training
from boostwise.operators.learners import fit_class_stump, fit_regression_stump, grow_tree


def frame(spark, X, y, w=None, partitions=3):
    w = np.ones(len(y)) if w is None else w
    rows = [(i, [float(v) for v in X[i]], float(y[i]), float(w[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, "id BIGINT, features ARRAY<DOUBLE>, y DOUBLE, w DOUBLE")
    return df.repartition(partitions)


def tie_heavy(seed, n=60, d=3, levels=5):
    rng = np.random.default_rng(seed)
    X = rng.integers(0, levels, size=(n, d)).astype(float)
    y = ((X[:, 0] + rng.integers(0, 3, size=n)) > 3).astype(float)
    return X, y


@pytest.mark.parametrize("kind", [S.STUMP_ZERO_BELOW, S.STUMP_COMPLEMENT, S.STUMP_ONE_BELOW])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_class_stump_matches_bruteforce(spark, kind, seed):
    X, y = tie_heavy(seed)
    w = np.random.default_rng(seed + 10).uniform(0.1, 2.0, len(y))
    got = fit_class_stump(frame(spark, X, y, w), kind, F.col("y"), F.col("w"))
    j, t, p, e = bf.best_class_stump(X, y, w, kind)
    assert (got.feature, got.threshold, got.polarity) == (j, t, p)
    assert got.error == pytest.approx(e, abs=1e-12)


def test_class_stump_ties_go_to_lowest_feature_threshold_and_positive_polarity(spark):
    # Two identical features: the first must win; every threshold of a
    # constant label ties, so the lowest one with polarity +1 must win.
    X = np.array([[1, 1], [2, 2], [3, 3], [4, 4]], dtype=float)
    y = np.array([1, 1, 1, 1], dtype=float)
    got = fit_class_stump(frame(spark, X, y), S.STUMP_ZERO_BELOW, F.col("y"), F.col("w"))
    assert (got.feature, got.threshold, got.polarity, got.error) == (0, 1.0, 1, 0.0)


@pytest.mark.parametrize("seed", [4, 5])
def test_regression_stump_matches_bruteforce(spark, seed):
    rng = np.random.default_rng(seed)
    X = rng.integers(0, 6, size=(50, 3)).astype(float)
    r = X[:, 1] * 2.0 + rng.normal(0, 1, 50)
    got = fit_regression_stump(frame(spark, X, r), F.col("y"))
    j, t, left, right = bf.best_regression_stump(X, r)
    assert (got.feature, got.threshold) == (j, t)
    assert got.left_value == pytest.approx(left)
    assert got.right_value == pytest.approx(right)


def test_regression_stump_on_constant_features_is_one_mean_leaf(spark):
    X = np.array([[3.0], [3.0], [3.0]])
    r = np.array([1.0, 2.0, 6.0])
    got = fit_regression_stump(frame(spark, X, r), F.col("y"))
    assert got.feature is None and got.threshold is None
    assert got.left_value == pytest.approx(3.0) and got.right_value == pytest.approx(3.0)


def _tree_rows(tree):
    return {n: (j, t, v) for n, (j, t, v) in ((r["node"], (r["feature"], r["threshold"], r["value"])) for r in tree.rows())}


@pytest.mark.parametrize("depth", [1, 2, 3])
@pytest.mark.parametrize("seed", [6, 7])
def test_gini_tree_matches_bruteforce(spark, depth, seed):
    X, y = tie_heavy(seed, n=80, d=4, levels=6)
    w = np.random.default_rng(seed).uniform(0.5, 1.5, len(y))
    tree = grow_tree(frame(spark, X, y, w), S.GINI_TREE, depth, F.col("y"), F.col("w"))
    want = bf.grow_tree(X, y, w, depth, "gini")
    got = _tree_rows(tree)
    assert set(got) == set(want)
    for n, (j, t, v) in want.items():
        gj, gt, gv = got[n]
        assert (gj, gt) == (j, t), n
        assert gv == pytest.approx(v), n


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_weighted_sse_tree_matches_bruteforce(spark, depth):
    rng = np.random.default_rng(11)
    X = rng.integers(0, 8, size=(70, 3)).astype(float)
    t = X[:, 0] - X[:, 2] + rng.normal(0, 0.5, 70)
    w = rng.uniform(0.2, 3.0, 70)
    tree = grow_tree(frame(spark, X, t, w), S.SSE_TREE, depth, F.col("y"), F.col("w"))
    want = bf.grow_tree(X, t, w, depth, "sse")
    got = _tree_rows(tree)
    assert set(got) == set(want)
    for n, (j, thr, v) in want.items():
        assert (got[n][0], got[n][1]) == (j, thr), n
        assert got[n][2] == pytest.approx(v), n


def test_tree_stops_at_pure_node_and_when_no_split_exists(spark):
    X = np.array([[0.0], [0.0], [1.0], [1.0]])
    y = np.array([0.0, 1.0, 1.0, 1.0])
    tree = grow_tree(frame(spark, X, y), S.GINI_TREE, 3, F.col("y"), F.col("w"))
    got = _tree_rows(tree)
    # Root splits at 0.5; the left child cannot split (one value) and the right one is pure.
    assert got[1][:2] == (0, 0.5)
    assert got[2] == (None, None, 0.0)
    assert got[3] == (None, None, 1.0)
    assert set(got) == {1, 2, 3}


def test_tree_expression_scores_like_the_bruteforce_tree(spark):
    X, y = tie_heavy(21, n=60, d=3)
    df = frame(spark, X, y)
    tree = grow_tree(df, S.GINI_TREE, 3, F.col("y"), F.col("w"))
    scored = {r["id"]: r["h"] for r in df.select("id", tree.to_column().alias("h")).collect()}
    want = bf.tree_predict(bf.grow_tree(X, y, np.ones(len(y)), 3, "gini"), X)
    assert [scored[i] for i in range(len(y))] == list(want)


@pytest.mark.parametrize("kind", [S.STUMP_ZERO_BELOW, S.STUMP_COMPLEMENT, S.STUMP_ONE_BELOW])
@pytest.mark.parametrize("ranges", [2, 6, 20])
def test_opened_ranges_give_the_exact_stump(spark, monkeypatch, kind, ranges):
    monkeypatch.setattr(S, "RANGES", ranges)
    rng = np.random.default_rng(5)
    X = rng.integers(0, 40, size=(120, 2)).astype(float)
    X[::3, 0] = 7.0
    y = (X[:, 1] > 17).astype(float)
    y[::7] = 1 - y[::7]
    w = rng.uniform(0.5, 2.0, 120)
    got = fit_class_stump(frame(spark, X, y, w), kind, F.col("y"), F.col("w"))
    j, t, p, e = bf.best_class_stump(X, y, w, kind)
    assert (got.feature, got.threshold, got.polarity) == (j, t, p)
    assert got.error == pytest.approx(e)


@pytest.mark.parametrize("ranges", [2, 5, 16])
def test_opened_ranges_give_the_exact_regression_stump(spark, monkeypatch, ranges):
    monkeypatch.setattr(S, "RANGES", ranges)
    rng = np.random.default_rng(8)
    X = rng.normal(size=(150, 3)).round(2)
    r = np.sin(X[:, 2]) + rng.normal(0, 0.3, 150)
    got = fit_regression_stump(frame(spark, X, r), F.col("y"))
    j, t, left, right = bf.best_regression_stump(X, r)
    assert (got.feature, got.threshold) == (j, t)
    assert (got.left_value, got.right_value) == (pytest.approx(left), pytest.approx(right))


def test_search_result_does_not_depend_on_partitioning(spark):
    X, y = tie_heavy(9, n=90, d=4)
    a = fit_class_stump(frame(spark, X, y, partitions=1), S.STUMP_COMPLEMENT, F.col("y"), F.col("w"))
    b = fit_class_stump(frame(spark, X, y, partitions=7), S.STUMP_COMPLEMENT, F.col("y"), F.col("w"))
    assert (a.feature, a.threshold, a.polarity) == (b.feature, b.threshold, b.polarity)


@pytest.mark.parametrize("kind,criterion", [(S.GINI_TREE, "gini"), (S.SSE_TREE, "sse")])
@pytest.mark.parametrize("ranges,values", [(2, 0), (5, 0), (5, 100_000), (12, 0)])
def test_opened_ranges_give_the_exact_tree(spark, monkeypatch, kind, criterion, ranges, values):
    # Nodes without rows in some ranges need thresholds that bridge them. Values are compared on the cluster, or on the driver.
    monkeypatch.setattr(S, "RANGES", ranges)
    monkeypatch.setattr(training, "MOST_VALUES", values)
    rng = np.random.default_rng(17)
    X = rng.integers(0, 30, size=(90, 3)).astype(float)
    X[::4, 1] = 11.0
    y = ((X[:, 0] > 12) ^ (X[:, 1] > 20)).astype(float) if criterion == "gini" else X[:, 0] - 0.5 * X[:, 1]
    w = rng.uniform(0.5, 2.0, 90)
    tree = grow_tree(frame(spark, X, y, w), kind, 3, F.col("y"), F.col("w"))
    want = bf.grow_tree(X, y, w, 3, criterion)
    got = _tree_rows(tree)
    assert set(got) == set(want)
    for n, (j, thr, v) in want.items():
        assert (got[n][0], got[n][1]) == (j, thr), n
        assert got[n][2] == pytest.approx(v), n


@pytest.mark.parametrize("kind", [S.GINI_TREE, S.SSE_TREE, S.SSE_STUMP, *S.CLASS_STUMPS])
def test_no_cut_inside_a_range_beats_its_bound(kind):
    rng = np.random.default_rng(23)
    for _ in range(300):
        n = int(rng.integers(3, 25))
        w = rng.uniform(0.1, 3, n)
        t = rng.integers(0, 2, n).astype(float) if kind in S.CLASSIFICATION_KINDS else rng.normal(rng.normal(), 1, n)
        running = np.concatenate([np.zeros((1, S.SUMS)), S.row_sums(kind in S.CLASSIFICATION_KINDS, t, w).cumsum(axis=0)])
        start, end = sorted(rng.choice(n + 1, 2, replace=False))
        bound = S.least_inside(kind, running[start], running[end], running[-1])
        # Cuts between sorted rows, with every row a value of its own.
        at = np.arange(start, end)
        cuts = S.cut_scores(kind, running[at], running[at + 1], np.broadcast_to(running[-1], (len(at), S.SUMS)))[0]
        assert bound <= cuts.min() + 1e-9


def test_least_error_wins_by_however_little(spark):
    # Feature 0 leaves one row of tiny weight wrong; feature 1 leaves none.
    rows = [(0, [1.0, 1.0], 0, 1.0), (1, [2.0, 2.0], 1, 1.0), (2, [2.0, 1.0], 0, 3e-11)]
    data = spark.createDataFrame(rows, "node INT, features ARRAY<DOUBLE>, label INT, w DOUBLE").withColumn("node", F.lit(1))
    best = fit_class_stump(data, S.STUMP_ZERO_BELOW, F.col("label"), F.col("w"))
    assert (best.feature, best.threshold, best.polarity) == (1, 2.0, 1)


def test_a_feature_with_many_values_needs_no_shuffle_of_them(spark, monkeypatch):
    # Only a few dozen rows around the best cut are compared by value.
    monkeypatch.setattr(training, "MOST_VALUES", 100)
    monkeypatch.setattr(training.TrainingTable, "open", lambda *_: pytest.fail("values were shuffled"))
    rng = np.random.default_rng(31)
    x = rng.permutation(60_000) / 7
    y = (x > np.median(x)) ^ (rng.random(len(x)) < 0.2)
    rows = spark.createDataFrame(pd.DataFrame({"x": x, "y": y.astype(float)})).select(F.array("x").alias("features"), "y")
    got = fit_class_stump(rows, S.STUMP_COMPLEMENT, F.col("y"))
    order = np.argsort(x)
    ones = y[order].cumsum()
    wrong = np.concatenate([[0], ones[:-1]]) + (~y).sum() - np.concatenate([[0], (~y)[order].cumsum()[:-1]])
    assert got.threshold == x[order][wrong.argmin()]
    assert got.error == pytest.approx(wrong.min() / len(x))


def test_packed_ranges_sum_up_by_feature():
    rng = np.random.default_rng(37)
    sizes = [2, 5000, 3, 2, 40, 1, 700, *[2] * 70]
    bounds = [np.arange(float(size)) for size in sizes]
    ranges = S.Ranges(bounds, [np.ones(size, bool) for size in sizes])
    layout = training.Layout.of(ranges, 1)
    X = np.stack([rng.integers(0, size, 300) for size in sizes], axis=1)
    stored = layout.coded(X.astype(float), X)
    rows = training.Rows(layout, {name: stored[name] for name in stored.dtype.names}, len(X))
    assert len(layout.packs) < 15
    for number, pack in enumerate(layout.packs):
        for feature, counts in pack.by_feature(np.bincount(stored[f"code{number}"], minlength=pack.size)[None]):
            assert list(counts[0]) == list(np.bincount(X[:, feature], minlength=sizes[feature]))
    for feature in range(len(sizes)):
        assert list(rows.code(feature)) == list(rows[feature]) == list(X[:, feature])


def test_large_tables_get_more_tasks_on_any_number_of_cores(spark, monkeypatch):
    monkeypatch.setattr(training, "ROWS_OF_A_TASK", 10)
    monkeypatch.setattr(training, "MOST_ROWS_OF_A_TASK", 50)
    rows = spark.range(1000).select("id", F.array(F.col("id") % 7).alias("features"), (F.col("id") % 2).alias("label"))
    with training.TrainingTable(rows, [F.lit(True)], [F.lit(False)]) as table:
        assert table.parts >= 20
        (n,), _ = table.measure([training.Measure(lambda own: (np.array([float(len(own))]), np.zeros(0)))])[0]
    assert n == 1000


@pytest.mark.parametrize("kind", S.BETWEEN_VALUES)
def test_no_task_gets_all_values_of_a_feature(kind):
    """Ranges that all may hold the best cut are opened in parts, which leave no cut between two ranges out."""
    rows, ranges = 300_000.0, S.Ranges([np.arange(40.0)], [np.zeros(40, bool)])
    sums = np.tile([rows / 2, rows / 2, rows / 2, rows], (40, 1))
    found = S.NodeSearch(kind, ranges, 1, ranges.running(sums[None])[0], sums, None)
    assert max(run.rows for run in found.runs) <= 1_000_000
    assert {(at, at + 1) for at in range(39)} == {(at, at + 1) for run in found.runs for at in range(run.first, run.last)}
    assert all(run.before[3] == run.first * rows for run in found.runs)
