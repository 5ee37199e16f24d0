"""Exact split search over value ranges.

Every feature is cut into a bounded number of value ranges, once for each fit.
A search sums the rows of a node by range, so what leaves a task doesn't grow
with the rows. Prefix sums over the ranges give the exact score of a cut at
each range's edge, and bound the score of every cut inside it. Only ranges
that can still hold the winner are opened to single values. Features with few
distinct values have one range for each, and need no second look.

Scores lie in [0, 1], the least is best, and those within ``TIE`` of the least tie
with it, so sums that differ only by floating-point order fall to the tie rule:
the lowest feature, then the lowest threshold, then polarity +1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores this close differ by the order of summation only.
TIE = 1e-12
# Score of a cut whose ratio is undefined: after every real one.
UNDEFINED = 2.0

# Kinds of search.
GINI_TREE = "gini_tree"          # weighted Gini, midpoint thresholds, left x <= t
SSE_TREE = "sse_tree"            # weighted squared error, midpoint thresholds, left x <= t
SSE_STUMP = "sse_stump"          # squared error, observed thresholds, left x < t
STUMP_ZERO_BELOW = "zero_below"  # +1: 0 if x < t else 1;  -1: 0 if x > t else 1
STUMP_COMPLEMENT = "complement"  # +1: 0 if x < t else 1;  -1: 0 if x >= t else 1
STUMP_ONE_BELOW = "one_below"    # +1: 1 if x < t else 0;  -1: 1 if x > t else 0

CLASS_STUMPS = (STUMP_ZERO_BELOW, STUMP_COMPLEMENT, STUMP_ONE_BELOW)
CLASSIFICATION_KINDS = CLASS_STUMPS + (GINI_TREE,)
# Kinds that cut between a value and the next one, not at a value.
BETWEEN_VALUES = (GINI_TREE, SSE_TREE)

# Sums kept for each range. Classification: weight of class 1, of class 0, rows of class 1, rows.
# Regression: weight, weighted target, weighted squared target, rows.
SUMS = 4
# Ranges of a feature. More of them leave fewer rows to open; many models on one table get fewer each.
RANGES = 16384
FEWEST_RANGES = 1024
# Rows of neighbouring ranges that are opened as one run. One task reads a run, so longer ones are opened in parts.
MOST_ROWS_OF_A_RUN = 1_000_000


def row_sums(classification: bool, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The four sums of single rows."""
    if classification:
        return np.stack([weight * target, weight * (1 - target), target, np.ones_like(target)], axis=1)
    return np.stack([weight, weight * target, weight * target * target, np.ones_like(target)], axis=1)


def without_residue(kind: str, sums: np.ndarray) -> np.ndarray:
    """Differences of sums, with exactly nothing where no row is left."""
    sums[..., : SUMS - 1][sums[..., 3] < 0.5] = 0
    if kind in CLASSIFICATION_KINDS:
        sums[..., 0][sums[..., 2] < 0.5] = 0
        sums[..., 1][sums[..., 3] - sums[..., 2] < 0.5] = 0
    return sums


def _ratio(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    return np.divide(top, bottom, out=np.full(np.broadcast(top, bottom).shape, np.nan), where=bottom != 0)


def _impurity(one: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """Half the weighted Gini impurity of a side; an empty side has none."""
    return np.nan_to_num(_ratio(one * zero, one + zero))


def _between(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Squared error that telling two sides apart removes."""
    rest = total - left
    apart = _ratio(left[..., 1], left[..., 0]) - _ratio(rest[..., 1], rest[..., 0])
    return np.nan_to_num(_ratio(left[..., 0] * rest[..., 0], total[..., 0]) * apart * apart)


def _spread(sums: np.ndarray) -> np.ndarray:
    """Squared error around the mean."""
    return np.maximum(0, sums[..., 2] - np.nan_to_num(_ratio(sums[..., 1] ** 2, sums[..., 0])))


def cut_scores(kind: str, below: np.ndarray, upto: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and polarity of a cut at a value, from the sums below it, up to it and of the whole node."""
    if kind in CLASS_STUMPS:
        all_one, all_zero = total[..., 0], total[..., 1]
        plus, minus = {
            STUMP_ZERO_BELOW: (below[..., 0] + (all_zero - below[..., 1]), (all_one - upto[..., 0]) + upto[..., 1]),
            STUMP_COMPLEMENT: (below[..., 0] + (all_zero - below[..., 1]), (all_one - below[..., 0]) + below[..., 1]),
            STUMP_ONE_BELOW: (below[..., 1] + (all_one - below[..., 0]), (all_zero - upto[..., 1]) + upto[..., 0]),
        }[kind]
        plus, minus = _ratio(plus, all_one + all_zero), _ratio(minus, all_one + all_zero)
        negative = minus < plus - TIE
        score, polarity = np.where(negative, minus, plus), np.where(negative, -1, 1)
    elif kind == GINI_TREE:
        rest = total - upto
        score = _ratio(_impurity(upto[..., 0], upto[..., 1]) + _impurity(rest[..., 0], rest[..., 1]), _impurity(total[..., 0], total[..., 1]))
        polarity = np.zeros(score.shape, int)
    else:
        gain = _between(upto if kind == SSE_TREE else below, total)
        score = np.clip(1 - _ratio(gain, _spread(total)), 0, None)
        polarity = np.zeros(score.shape, int)
    return np.where(np.isnan(score), UNDEFINED, score), polarity


def least_inside(kind: str, below: np.ndarray, upto: np.ndarray, total: np.ndarray) -> np.ndarray:
    """A score that no cut inside a range falls below, from the sums before the range and up to its end."""
    if kind in CLASS_STUMPS:
        # Errors are linear in the sums, so the best order of the range's rows gives the bound.
        first = below[..., 0] + total[..., 1] - upto[..., 1]
        second = below[..., 1] + total[..., 0] - upto[..., 0]
        return np.nan_to_num(_ratio(np.minimum(first, second), total[..., 0] + total[..., 1]))
    if kind == GINI_TREE:
        # The impurity of both sides is concave in the sums on the left, so it is least at a corner.
        corners = [_impurity(one, zero) + _impurity(total[..., 0] - one, total[..., 1] - zero)
                   for one in (below[..., 0], upto[..., 0]) for zero in (below[..., 1], upto[..., 1])]
        return np.nan_to_num(_ratio(np.min(corners, axis=0), _impurity(total[..., 0], total[..., 1])))
    # The gain is the square of the targets' product with a step. Targets differ from their range's mean
    # by vectors no longer than the range's own spread, and between means the gain is greatest at an edge.
    inside = upto - below
    reach = np.nan_to_num(_ratio(total[..., 0] * inside[..., 0], upto[..., 0] * (total[..., 0] - below[..., 0])))
    edge = np.sqrt(np.maximum(_between(below, total), _between(upto, total)))
    return np.clip(1 - np.nan_to_num(_ratio((edge + np.sqrt(_spread(inside) * reach)) ** 2, _spread(total))), 0, None)


class Ranges:
    """The value ranges of all features, numbered through. A range ends with its upper bound, which belongs to it."""

    def __init__(self, bounds: list[np.ndarray], single: list[np.ndarray]):
        self.bounds = bounds
        sizes = np.array([len(b) for b in bounds], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.size = int(sizes.sum())
        self.feature = np.repeat(np.arange(len(bounds)), sizes)
        self.last = np.repeat(self.starts + sizes - 1, sizes)
        self.values = np.concatenate([np.zeros(0), *bounds])
        # Ranges with a single value, their upper bound.
        self.single = np.concatenate([np.zeros(0, bool), *single])
        # Features with ranges of like number are summed up together; unused places point behind the last range.
        self.groups = []
        for width in sorted({1 << int(s - 1).bit_length() for s in sizes}):
            members = np.flatnonzero((sizes <= width) & (2 * sizes > width))
            place = self.starts[members][:, None] + np.arange(width)
            self.groups.append(np.where(np.arange(width) < sizes[members][:, None], place, self.size))

    def number(self, features: np.ndarray) -> np.ndarray:
        """The range of each value of (rows, features)."""
        return np.stack([np.minimum(np.searchsorted(b, features[:, f]), len(b) - 1) + self.starts[f] for f, b in enumerate(self.bounds)],
                        axis=1).astype(np.int32)

    def running(self, sums: np.ndarray) -> np.ndarray:
        """Sums over each range and all earlier ones of its feature; ``sums`` is (nodes, ranges, SUMS)."""
        padded = np.concatenate([sums, np.zeros_like(sums[:, :1])], axis=1)
        for places in self.groups:
            padded[:, places] = np.cumsum(padded[:, places], axis=2)
        return padded[:, :-1]


@dataclass
class Split:
    """The winning cut of a node: its feature and threshold, and the sums of the left side (x < t, or x <= t in trees)."""

    feature: int
    threshold: float
    polarity: int
    score: float
    left: np.ndarray

    def gain(self, node: np.ndarray) -> float:
        """Squared error that the cut removes from its node, whose sums are given."""
        return float(_between(self.left, node))


@dataclass
class Run:
    """Neighbouring ranges of a feature, to be opened to their single values in one node."""

    node: int
    feature: int
    first: int
    last: int
    before: np.ndarray
    total: np.ndarray
    rows: int


def midpoint(value: float, following: float) -> float:
    """Midpoint of two neighbours; the lower one where it would round up to the upper one."""
    middle = (value + following) / 2.0
    return value if middle == following else middle


class NodeSearch:
    """The search in one node: cuts that are known, and the runs of ranges that must be opened."""

    def __init__(self, kind: str, ranges: Ranges, node: int, upto: np.ndarray, sums: np.ndarray, only: int | None):
        first = ranges.starts[ranges.feature] == np.arange(ranges.size)
        below = np.where(first[:, None], 0.0, np.roll(upto, 1, axis=0))
        total = upto[ranges.last]
        filled = sums[:, 3] > 0.5
        if only is not None:
            filled &= ranges.feature == only
        more = total[:, 3] - upto[:, 3] > 0.5
        score, polarity = cut_scores(kind, below, upto, total)
        if kind in BETWEEN_VALUES:
            cut = filled & more
        else:
            cut = filled & (below[:, 3] > 0.5) if kind == SSE_STUMP else filled
        # The score at a range's edge is that of a real cut, also where its threshold isn't known yet.
        best = np.min(score[cut], initial=np.inf)
        floor = np.where(ranges.single, score, least_inside(kind, below, upto, total))
        inner = filled if kind != SSE_STUMP else filled & (cut | ~ranges.single)
        open_to = np.flatnonzero(np.where(ranges.single, cut, inner) & (floor <= best + 2 * TIE))
        self.kind, self.cuts, self.runs = kind, [], []
        needed: list[tuple[int, int]] = []
        for at in open_to.tolist():
            following = at
            if kind in BETWEEN_VALUES and more[at]:
                following = at + 1 + int(np.argmax(filled[at + 1 : ranges.last[at] + 1]))
            if ranges.single[at] and ranges.single[following]:
                value = float(ranges.values[at])
                threshold = midpoint(value, float(ranges.values[following])) if kind in BETWEEN_VALUES else value
                left = upto[at] if kind in BETWEEN_VALUES else below[at]
                self.cuts.append(Split(int(ranges.feature[at]), threshold, int(polarity[at]), float(score[at]), left))
            elif (needed and needed[-1][1] >= at and ranges.feature[needed[-1][0]] == ranges.feature[at]
                  and upto[following, 3] - below[needed[-1][0], 3] <= MOST_ROWS_OF_A_RUN):
                needed[-1] = (needed[-1][0], following)
            else:
                needed.append((at, following))
        for start, end in needed:
            self.runs.append(Run(node, int(ranges.feature[start]), start, end, below[start], total[start], int(upto[end, 3] - below[start, 3])))

    def winner(self, opened: list[Split]) -> Split | None:
        """The best of the known and the opened cuts; None if the node has no cut."""
        cuts = self.cuts + opened
        if not cuts:
            return None
        least = min(cut.score for cut in cuts)
        feature = min(cut.feature for cut in cuts if cut.score <= least + TIE)
        own = [cut for cut in cuts if cut.feature == feature]
        least = min(cut.score for cut in own)
        return min((cut for cut in own if cut.score <= least + TIE), key=lambda cut: cut.threshold)


def best_cuts(runs: list[tuple[str, Run]]):
    """Finds each run's best cut in a stream of its values; rows (run, value, s0 to s3) must come sorted by run and value."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}
        held = np.zeros((0, 2 + SUMS))
        running: dict[int, np.ndarray] = {}

        def take(rows: np.ndarray, following: np.ndarray) -> None:
            # ``following`` is the next value in the same run, NaN at its end.
            for run in np.unique(rows[:, 0]).astype(int).tolist():
                kind, spot = runs[run]
                own = rows[:, 0] == run
                sums = np.concatenate([running.get(run, spot.before)[None], rows[own, 2:]]).cumsum(axis=0)
                running[run] = sums[-1]
                below, upto, value, after = sums[:-1], sums[1:], rows[own, 1], following[own]
                score, polarity = cut_scores(kind, below, upto, np.broadcast_to(spot.total, below.shape))
                good = ~np.isnan(after) if kind in BETWEEN_VALUES else below[:, 3] > 0.5 if kind == SSE_STUMP else np.ones(len(value), bool)
                if not good.any():
                    continue
                least = min(score[good].min(), best[run][0] if run in best else np.inf)
                if run in best and best[run][0] <= least + TIE:
                    continue
                at = int(np.argmax(good & (score <= least + TIE)))
                threshold = midpoint(value[at], after[at]) if kind in BETWEEN_VALUES else value[at]
                best[run] = (float(score[at]), float(threshold), int(polarity[at]), *(upto if kind in BETWEEN_VALUES else below)[at].tolist())

        for batch in batches:
            rows = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns], axis=1)])
            new = np.flatnonzero(np.concatenate([[True], (np.diff(rows[:, 0]) != 0) | (np.diff(rows[:, 1]) != 0)])) if len(rows) else np.zeros(0, int)
            if not len(new):
                continue
            merged = np.concatenate([rows[new, :2], np.add.reduceat(rows[:, 2:], new, axis=0)], axis=1)
            held = merged[-1:]
            take(merged[:-1], np.where(merged[1:, 0] == merged[:-1, 0], merged[1:, 1], np.nan))
        if len(held):
            take(held, np.array([np.nan]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(best), pa.int32()), pa.array([list(map(float, found)) for found in best.values()], pa.list_(pa.float64()))], ["run", "cut"])

    return search


def value_summary(values: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` of sorted distinct values, each with the rows since the one before it."""
    if len(values) <= most:
        return values, counts
    upto = np.cumsum(counts)
    at = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, most + 1) / most))
    return values[at], np.diff(upto[at], prepend=0)


def range_bounds(values: np.ndarray, counts: np.ndarray, all_known: bool, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper bounds of a feature's ranges, and which of them hold a single value."""
    if all_known and len(values) <= most:
        return values, np.ones(len(values), bool)
    bounds, _ = value_summary(values, counts, most // 2)
    # A frequent value gets a range of its own.
    frequent = values[counts * most > 2 * counts.sum()]
    bounds = np.unique(np.concatenate([bounds, frequent, np.nextafter(frequent, -np.inf), [np.inf]]))
    return bounds, np.isin(bounds, frequent)


def quantile_cuts(rows: DataFrame, buckets: int, accuracy: int = 10000) -> DataFrame:
    """Approximate quantile cut points per feature: one aggregation over the rows.

    Returns ``(feature, k, cut)`` for ``k = 1 .. buckets-1``. ``percentile_approx``
    keeps a bounded sketch per feature and partition, so the job is a partial
    aggregation whatever the table size.
    """
    probs = [k / buckets for k in range(1, buckets)]
    ex = rows.select(F.posexplode("features").alias("feature", "value"))
    q = ex.groupBy("feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("cuts")
    )
    return q.select(
        F.col("feature").cast("int").alias("feature"),
        F.posexplode("cuts").alias("k", "cut"),
    ).select("feature", (F.col("k") + 1).cast("int").alias("k"), "cut")
