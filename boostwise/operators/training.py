"""Training rows spread over the cluster, and the steps by which any number of models learn from them at once.

A model's training is a generator. It asks for sums over the training rows,
gets them, and goes on. ``train_together`` puts the questions of all models into
one Spark job, so models on one table share every pass, whatever their kind,
depth or training rows. Scores and weights of
rows are worked out from the fitted learners in the pass that needs them. Every
few rounds the sums over the learners so far are stored beside the rows, so a
late round costs no more than an early one; a lost executor costs the rows it
held, which follow from the table and the learners again.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boostwise.operators import search as S
from boostwise.runtime import map_batches

#: Models that one table of training rows serves.
MOST_MODELS = 62
#: Least rows of a task, counted once for each model.
ROWS_OF_A_TASK = 10_000
#: Most rows of a task; larger tables get more tasks, a whole number for each core.
MOST_ROWS_OF_A_TASK = 1_000_000
#: Rows that lie column by column in one block.
ROWS_OF_A_BLOCK = 1 << 15
#: Learners of a model that each pass works out anew; the sums of earlier ones are carried beside the rows.
MOST_PENDING = 12
#: Features with few ranges share a code, as long as it has no more values than this.
MOST_CODES = 4096
#: Rows whose values are compared on the Spark driver; more are compared on the cluster.
MOST_VALUES = 100_000
#: Partial sums that are added up on the Spark driver; more are first added up on the cluster.
MOST_PARTS = 32


class Features:
    """Features of some rows: ``features[f]`` holds the values of one for all rows. Made from a (rows, features) matrix."""

    def __init__(self, matrix: np.ndarray):
        self.matrix, self.held = matrix, {}

    @classmethod
    def of(cls, features: Features | np.ndarray) -> Features:
        return features if isinstance(features, Features) else cls(features)

    def __len__(self) -> int:
        return len(self.matrix)

    def __getitem__(self, feature: int) -> np.ndarray:
        if feature not in self.held:
            self.held[feature] = np.ascontiguousarray(self.matrix[:, feature])
        return self.held[feature]

    def carried(self, model: int, name: str, start: float) -> float | np.ndarray:
        """A model's sum over its carried learners, or ``start`` if none are carried."""
        return start


@dataclass
class Pack:
    """Features whose ranges make up one code: the range of feature ``n`` is ``code // strides[n] % sizes[n]``."""

    features: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    strides: list[int] = field(default_factory=list)
    size: int = 1

    def add(self, feature: int, size: int) -> None:
        self.features.append(feature)
        self.sizes.append(size)
        self.strides.append(self.size)
        self.size *= size

    def by_feature(self, sums: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Sums by range of each feature, from (groups, codes)."""
        apart = sums.reshape(len(sums), *self.sizes[::-1])
        for n, feature in enumerate(self.features):
            kept = len(self.sizes) - n
            yield feature, apart.sum(axis=tuple(axis for axis in range(1, apart.ndim) if axis != kept))


@dataclass
class Layout:
    """How a block stores its rows: codes for the ranges of values, and the value itself where a range has several."""

    starts: np.ndarray
    packs: list[Pack]
    #: The value of each range of a feature; None where values are stored.
    decoded: list[np.ndarray | None]
    bits: np.dtype
    carried: list[tuple[int, str]]

    @classmethod
    def of(cls, ranges: S.Ranges, models: int) -> Layout:
        sizes = [len(b) for b in ranges.bounds]
        single = [ranges.single[start : start + size].all() for start, size in zip(ranges.starts, sizes)]
        packs: list[Pack] = []
        for feature in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
            # An array has at most 64 axes.
            pack = next((p for p in packs if p.size * sizes[feature] <= MOST_CODES and len(p.sizes) < 32), None)
            if pack is None:
                packs.append(pack := Pack())
            pack.add(feature, sizes[feature])
        return cls(ranges.starts, packs, [b if known else None for b, known in zip(ranges.bounds, single)], np.min_scalar_type((1 << models) - 1), [])

    def __post_init__(self) -> None:
        self.places = {feature: (number, n) for number, pack in enumerate(self.packs) for n, feature in enumerate(pack.features)}
        self.tables: dict[tuple, np.ndarray] = {}

    def ranges_of(self, feature: int) -> np.ndarray:
        """The feature's range for each code of its pack."""
        number, n = self.places[feature]
        pack = self.packs[number]
        return np.arange(pack.size) // pack.strides[n] % pack.sizes[n]

    def table(self, feature: int, values: bool) -> np.ndarray:
        """The feature's range, or its value, for each code of its pack."""
        if (feature, values) not in self.tables:
            found = self.ranges_of(feature)
            self.tables[feature, values] = self.decoded[feature][found] if values else found
        return self.tables[feature, values]

    def row(self) -> np.dtype:
        """One row's features."""
        codes = [(f"code{n}", np.min_scalar_type(pack.size - 1)) for n, pack in enumerate(self.packs)]
        return np.dtype([*codes, *((f"value{f}", "<f8") for f, known in enumerate(self.decoded) if known is None)])

    def coded(self, features: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Rows as they are stored, from their values and the range of each."""
        stored = np.empty(len(features), self.row())
        for n, pack in enumerate(self.packs):
            stored[f"code{n}"] = sum(found[:, f].astype(np.int64) * stride for f, stride in zip(pack.features, pack.strides))
        for f, known in enumerate(self.decoded):
            if known is None:
                stored[f"value{f}"] = features[:, f]
        return stored

    def columns(self) -> list[tuple[str, np.dtype]]:
        """What a block holds, in its order."""
        row = self.row()
        return [("label", np.dtype("<f8")), ("weight", np.dtype("<f8")), *((name, row[name]) for name in row.names or ()), ("trains", self.bits), ("tests", self.bits)]


class Rows(Features):
    """Rows of a block: features, label, weight, bits that say which models learn from and test on a row, and carried sums."""

    def __init__(self, layout: Layout, columns: dict, size: int, at: np.ndarray | None = None):
        self.layout, self.columns, self.size, self.at, self.held = layout, columns, size, at, {}

    def __len__(self) -> int:
        return self.size

    def column(self, name: str | tuple[int, str]) -> np.ndarray:
        if self.at is None:
            return self.columns[name]
        if name not in self.held:
            self.held[name] = self.columns[name][self.at]
        return self.held[name]

    label = property(lambda self: self.column("label"))
    weight = property(lambda self: self.column("weight"))
    trains = property(lambda self: self.column("trains"))
    tests = property(lambda self: self.column("tests"))
    features = property(lambda self: self)

    def code(self, feature: int) -> np.ndarray:
        """The range of each row's value, numbered from the feature's first one."""
        return np.take(self.layout.table(feature, False), self.column(f"code{self.layout.places[feature][0]}"))

    def __getitem__(self, feature: int) -> np.ndarray:
        if feature not in self.held:
            if self.layout.decoded[feature] is None:
                return self.column(f"value{feature}")
            self.held[feature] = np.take(self.layout.table(feature, True), self.column(f"code{self.layout.places[feature][0]}"))
        return self.held[feature]

    def carried(self, model: int, name: str, start: float) -> float | np.ndarray:
        return self.column((model, name)) if (model, name) in self.columns else start

    def training(self, model: int) -> Rows:
        """The rows that a model learns from; models with the same ones share them."""
        chosen = (self.trains >> model) & 1 == 1
        if chosen.all():
            return self
        key = chosen.tobytes()
        if key not in self.held:
            at = np.flatnonzero(chosen)
            self.held[key] = Rows(self.layout, self.columns, len(at), at if self.at is None else self.at[at])
        return self.held[key]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), flat.dtype)


BLOCK_SCHEMA = "size int, rows binary, carried binary"


def block_batch(size: int, rows: bytes, carried: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([rows], pa.binary()), pa.array([carried], pa.binary())], ["size", "rows", "carried"])


def read_blocks(blocks: Iterable[tuple[int, bytes, bytes]], layout: Layout) -> Iterator[tuple[Rows, bytes]]:
    """Each block (size, rows, carried) as rows, and as it is stored."""
    for size, stored, carried in blocks:
        at, columns = 0, {}
        for name, kind in layout.columns():
            columns[name] = np.frombuffer(stored, kind, size, at)
            at += size * kind.itemsize
        if layout.carried:
            columns.update(zip(layout.carried, np.frombuffer(carried, "<f8").reshape(len(layout.carried), size)))
        yield Rows(layout, columns, size), stored


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Buffer, pa.Buffer]]:
    for batch in batches:
        for size, stored, carried in zip(*batch.columns):
            yield size.as_py(), stored.as_buffer(), carried.as_buffer()


class Forest:
    """Trees of one ensemble as arrays, one row each; node n has the children 2n (x <= threshold) and 2n + 1."""

    def __init__(self, depth: int):
        self.depth, self.size = depth, 0
        self.feature = np.zeros((0, 2 << depth), np.int32)
        self.threshold = np.zeros((0, 2 << depth))
        self.value = np.zeros((0, 2 << depth))

    def add(self, splits: dict[int, tuple[int, float]], values: dict[int, float]) -> None:
        row = np.full((1, self.feature.shape[1]), -1, np.int32), np.zeros((1, self.feature.shape[1])), np.zeros((1, self.feature.shape[1]))
        for node, (feature, threshold) in splits.items():
            row[0][0, node], row[1][0, node] = feature, threshold
        for node, value in values.items():
            row[2][0, node] = value
        self.feature, self.threshold, self.value = (np.concatenate(pair) for pair in zip((self.feature, self.threshold, self.value), row))
        self.size += 1

    def leaves(self, tree: int, features: Features) -> np.ndarray:
        """The node at which each row ends in a tree."""
        kind = np.min_scalar_type((2 << self.depth) - 1)

        def end(node: int) -> np.ndarray:
            feature = int(self.feature[tree, node])
            if feature < 0:
                return kind.type(node)
            right = ~(features[feature] <= self.threshold[tree, node])
            one, other = end(2 * node), end(2 * node + 1)
            # All bits of the mask are set where a row goes right.
            return one ^ ((one ^ other) & np.negative(right.astype(kind)))

        return np.broadcast_to(end(1), len(features))

    def each(self, features: Features, first: int = 0) -> Iterator[np.ndarray]:
        """The outputs of one tree after the other, from ``first`` on."""
        for tree in range(first, self.size):
            yield np.take(self.value[tree], self.leaves(tree, features))

    def outputs(self, features: Features | np.ndarray) -> np.ndarray:
        """Each tree's output for each row, (rows, trees)."""
        features = Features.of(features)
        return np.stack([*self.each(features)], axis=1) if self.size else np.zeros((len(features), 0))

    def total(self, start: float | np.ndarray, features: Features, terms: np.ndarray, first: int = 0) -> np.ndarray:
        """``start`` plus what each tree adds, in order, as an ensemble's column expression adds them; ``terms`` is by tree and node."""
        total = np.full(len(features), start, float)
        for tree in range(first, self.size):
            total += np.take(terms[tree], self.leaves(tree, features))
        return total


@dataclass
class Measure:
    """A question: ``read`` gets each batch of rows and returns two arrays, one to be summed up and one whose least values count.

    With ``listed`` the first one is a list that is put together instead.
    """

    read: Callable[[Rows], tuple[np.ndarray, np.ndarray]]
    listed: bool = False

    def add(self, one: tuple | None, other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        if one is None:
            return other
        return np.concatenate([one[0], other[0]]) if self.listed else one[0] + other[0], np.minimum(one[1], other[1])


@dataclass
class Opening:
    """A question for the best cuts inside runs of ranges; ``nodes`` routes a model's training rows, ``target`` gives targets and weights."""

    kind: str
    runs: list[S.Run]
    nodes: Callable[[Rows], np.ndarray]
    target: Callable[[Rows], tuple[np.ndarray, np.ndarray]]
    model: int

    def values(self, rows: Rows) -> np.ndarray:
        """The distinct values in each run: the run's place, the value and the four sums of its rows."""
        own, found = rows.training(self.model), [np.zeros((0, 2 + S.SUMS))]
        if len(own):
            target, weight = self.target(own)
            node = np.where(np.isnan(weight), 0, self.nodes(own))
            sums = S.row_sums(self.kind in S.CLASSIFICATION_KINDS, target, weight)
            for number, run in enumerate(self.runs):
                place, start = own.code(run.feature), int(own.layout.starts[run.feature])
                inside = (node == run.node) & (place >= run.first - start) & (place <= run.last - start)
                if inside.any():
                    value, where = np.unique(own[run.feature][inside], return_inverse=True)
                    found.append(np.stack([np.full(len(value), float(number)), value, *(np.bincount(where, column) for column in sums[inside].T)], axis=1))
        return np.concatenate(found)

    def few(self) -> bool:
        return sum(run.rows for run in self.runs) <= MOST_VALUES

    def cuts(self, found: Iterator[pa.RecordBatch]) -> list[list[S.Split]]:
        """The cuts of each run, from rows (run, cut) of ``search.best_cuts``."""
        cuts: list[list[S.Split]] = [[] for _ in self.runs]
        for batch in found:
            for number, (score, threshold, polarity, *left) in zip(*(column.to_pylist() for column in batch.columns)):
                cuts[number].append(S.Split(self.runs[number].feature, threshold, int(polarity), score, np.array(left)))
        return cuts


def value_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values[:, 0].astype(np.int32)), *(pa.array(column) for column in values[:, 1:].T)],
                                      ["run", "value", "s0", "s1", "s2", "s3"])


Steps = Generator[Measure | Opening, object, object]


class TrainingTable:
    """Cached blocks of rows, in a fixed order, so that a recomputed partition is the same one."""

    def __init__(self, data: DataFrame, trains: list[Column], tests: list[Column], weight: Column | None = None, key: Column | None = None):
        spark = data.sparkSession
        bits = lambda marks: reduce(Column.bitwiseOR, [F.when(mark, F.lit(1 << n)).otherwise(F.lit(0)).cast("bigint") for n, mark in enumerate(marks)])
        rows = data.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<double>").alias("features"),
                           F.col("label").cast("double").alias("label"), (weight if weight is not None else F.lit(1.0)).cast("double").alias("weight"),
                           bits(trains).alias("trains"), bits(tests).alias("tests"), (F.col("id") if key is None else key).cast("bigint").alias("key"))
        # Models that share a pass share what it may send.
        ranges, size = find_ranges(rows, max(S.RANGES // len(trains), min(S.RANGES, S.FEWEST_RANGES)))
        self.ranges, self.layout, self.states = ranges, Layout.of(ranges, len(trains)), {}
        cores, layout = max(1, spark.sparkContext.defaultParallelism), self.layout
        # A small table isn't worth a task on every core in each pass.
        self.parts = min(cores, 1 + size * len(trains) // ROWS_OF_A_TASK) * max(1, -(-size // (cores * MOST_ROWS_OF_A_TASK)))

        def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    features = _matrix(batch.column(1))
                    stored = layout.coded(features, ranges.number(features) - ranges.starts)
                    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(stored.dtype.itemsize), len(batch), [None, pa.py_buffer(stored.tobytes())])
                    yield pa.RecordBatch.from_arrays([batch.column(0), packed.cast(pa.binary()), *batch.columns[2:]], batch.schema.names)

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += len(batch)
                if size >= ROWS_OF_A_BLOCK:
                    yield block(held, size)
                    held, size = [], 0
            yield block(held, size)

        def block(held: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
            flat = {name: np.concatenate([np.zeros(0), *(batch.column(name).to_numpy(zero_copy_only=False) for batch in held)]) if name in ("label", "weight")
                    else np.concatenate([np.zeros(0, np.int64), *(batch.column(name).to_numpy() for batch in held)]) for name in ("label", "weight", "trains", "tests")}
            features = np.frombuffer(b"".join(value for batch in held for value in batch.column("features").to_pylist()), layout.row()) if size else np.zeros(0, layout.row())
            return block_batch(size, b"".join((flat[name] if name in flat else features[name]).astype(kind).tobytes() for name, kind in layout.columns()), b"")

        schema = "id bigint, features binary, label double, weight double, trains bigint, tests bigint, key bigint"
        ordered = map_batches(rows, coded, schema).repartition(max(cores, self.parts), "key").sortWithinPartitions("id", "label", "weight", "features")
        self.keep(map_batches(ordered.coalesce(self.parts), blocks, BLOCK_SCHEMA))

    def keep(self, rows: DataFrame) -> None:
        self.rows = rows.persist()
        self.rows.count()
        # Planned once, for all passes.
        self.blocks = self.rows.rdd

    def carry(self) -> None:
        """Store each model's sums over its learners so far beside the rows, so that later passes start from these."""
        states, layout = list(self.states.values()), self.layout

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, stored in read_blocks(blocks_of(batches), layout):
                yield block_batch(len(rows), stored.to_pybytes(), b"".join(total(rows).tobytes() for state in states for total in state.sums().values()))

        before = self.rows
        self.keep(map_batches(before, write, BLOCK_SCHEMA))
        before.unpersist()
        self.layout = replace(layout, carried=[(state.model, name) for state in states for name in state.sums()])
        for state in states:
            state.carried = state.forest.size

    def __enter__(self) -> TrainingTable:
        return self

    def __exit__(self, *exc) -> None:
        self.rows.unpersist()

    def measure(self, questions: list[Measure]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Answer all questions in one pass."""

        layout = self.layout

        def read(blocks: Iterator[tuple]) -> Iterator[list]:
            found: list = [None] * len(questions)
            for rows, _ in read_blocks(blocks, layout):
                for n, question in enumerate(questions):
                    found[n] = question.add(found[n], question.read(rows))
            yield found

        def add(one: list, other: list) -> list:
            return [question.add(a, b) if b else a for question, a, b in zip(questions, one, other)]

        answers = self.blocks.mapPartitions(read)
        return answers.treeReduce(add) if self.parts > MOST_PARTS else reduce(add, answers.collect())

    def open(self, question: Opening) -> list[list[S.Split]]:
        """The best cuts inside runs of any size: values are summed before they move, and meet in the order of their size."""

        layout = self.layout

        def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, _ in read_blocks(blocks_of(batches), layout):
                yield value_batch(question.values(rows))

        found = map_batches(self.rows, values, "run int, value double, s0 double, s1 double, s2 double, s3 double")
        ordered = found.repartition(min(self.parts, len(question.runs)), "run").sortWithinPartitions("run", "value")
        search = S.best_cuts([(question.kind, run) for run in question.runs])
        return question.cuts(map_batches(ordered, search, "run int, cut array<double>").toArrow().to_batches())


def find_ranges(rows: DataFrame, ranges: int) -> tuple[S.Ranges, int]:
    """At most about ``ranges`` value ranges for each feature of all rows that some model learns from or is tested on, and the number of these rows."""
    most = 4 * ranges

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}
        for batch in batches:
            # Left to Spark, this filter would work out every model's choice of rows anew for each time that it is named.
            used = (batch.column(1).to_numpy() | batch.column(2).to_numpy()) != 0
            for feature, column in enumerate(_matrix(batch.column(0).filter(pa.array(used))).T):
                value, count = np.unique(column, return_counts=True)
                held[feature] = _joined([held.get(feature), (value, count, len(value) <= most)], most)
        yield _summary_batch(held)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}
        for batch in batches:
            for feature, value, count, known in zip(*(column.to_pylist() for column in batch.columns)):
                held[feature] = _joined([held.get(feature), (np.array(value), np.array(count), known)], most)
        yield _summary_batch(held)

    schema = "feature int, value array<double>, count array<bigint>, known boolean"
    parts = map_batches(rows.select("features", "trains", "tests"), summarised, schema)
    found = {r["feature"]: r for r in map_batches(parts.repartition("feature"), joined, schema).collect()}
    bounds = [S.range_bounds(np.array(found[f]["value"]), np.array(found[f]["count"]), found[f]["known"], ranges) for f in sorted(found)]
    return S.Ranges([b for b, _ in bounds], [s for _, s in bounds]), max([0, *(sum(row["count"]) for row in found.values())])


def _joined(parts: list[tuple | None], most: int) -> tuple:
    """One summary of several: the values, their counts, and whether these are all the values there are."""
    parts = [part for part in parts if part]
    value, where = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
    count = np.bincount(where, np.concatenate([part[1] for part in parts])).astype(np.int64)
    known = all(part[2] for part in parts) and len(value) <= most
    return *S.value_summary(value, count, most), known


def _summary_batch(held: dict[int, tuple]) -> pa.RecordBatch:
    kinds = [pa.list_(pa.float64()), pa.list_(pa.int64()), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), *(pa.array([part[n] for part in held.values()], kind) for n, kind in enumerate(kinds))],
                                      ["feature", "value", "count", "known"])


def train_together(table: TrainingTable, models: list[Steps]) -> list:
    """Run all trainings to their end and return their results; each pass over the table serves all that wait for one."""
    results: list = [None] * len(models)
    waiting: dict[int, Measure | Opening] = {}

    def go_on(model: int, answer: object) -> None:
        try:
            waiting[model] = models[model].send(answer)
        except StopIteration as end:
            waiting.pop(model, None)
            results[model] = end.value
            table.states.pop(model, None)

    for model in range(len(models)):
        go_on(model, None)
    while waiting:
        if any(state.forest.size - state.carried >= MOST_PENDING for state in table.states.values()):
            table.carry()
        # The values of short runs come along in the same pass as all sums.
        asked = {m: q if isinstance(q, Measure) else Measure(lambda rows, q=q: (q.values(rows).ravel(), np.zeros(0)), listed=True)
                 for m, q in waiting.items() if isinstance(q, Measure) or q.few()}
        answers = dict(zip(asked, table.measure(list(asked.values())))) if asked else {}
        for model, question in dict(waiting).items():
            if isinstance(question, Measure):
                go_on(model, answers[model])
            elif model in answers:
                values = answers[model][0].reshape(-1, 2 + S.SUMS)
                ordered = value_batch(values[np.lexsort((values[:, 1], values[:, 0]))])
                go_on(model, question.cuts(S.best_cuts([(question.kind, run) for run in question.runs])([ordered])))
            else:
                go_on(model, table.open(question))
    return results


class LevelSums:
    """Reads one tree level: sums by range of some nodes, and the number, least and greatest target of all open ones."""

    def __init__(self, kind: str, size: int, model: int, route: Forest | None, nodes: list[int], summed: list[int], target: Callable, extra: Callable | None):
        self.kind, self.size, self.model, self.route, self.target, self.extra = kind, size, model, route, target, extra
        self.nodes, self.summed = np.array(nodes), np.array(summed)

    def node_of(self, rows: Rows) -> np.ndarray:
        return self.route.leaves(0, rows) if self.route else np.ones(len(rows), np.uint8)

    def __call__(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        own = rows.training(self.model)
        target, weight = self.target(own)
        place = np.full(int(self.nodes.max()) + 2, -1)
        place[self.nodes] = np.arange(len(self.nodes))
        node = place[np.minimum(self.node_of(own), len(place) - 1)]
        node[np.isnan(weight)] = -1
        least = np.full((2, len(self.nodes)), np.inf)
        counts = np.zeros(len(self.nodes))
        for n in range(len(self.nodes)):
            inside = target[node == n]
            if len(inside):
                counts[n], least[0, n], least[1, n] = len(inside), inside.min(), -inside.max()
        summed = np.full(len(self.nodes) + 1, -1)
        summed[np.searchsorted(self.nodes, self.summed)] = np.arange(len(self.summed))
        group = summed[node]
        rest = np.flatnonzero(group >= 0)
        sums = S.row_sums(self.kind in S.CLASSIFICATION_KINDS, target[rest], weight[rest])
        table = self.range_sums(own, rest if len(rest) < len(own) else None, group[rest], sums)
        extra = self.extra(rows) if self.extra else np.zeros(0)
        return np.concatenate([counts, table.ravel(), extra]), least.ravel()

    def range_sums(self, own: Rows, at: np.ndarray | None, group: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Sums by group and range of the rows ``at``."""
        groups, starts = len(self.summed), own.layout.starts
        table = np.zeros((groups, self.size, S.SUMS))
        columns = [None if (column == 1).all() else np.ascontiguousarray(column) for column in sums.T]
        for number, pack in enumerate(own.layout.packs):
            code = own.column(f"code{number}")
            code = code if at is None else code[at]
            key = code.astype(np.int64) if groups == 1 else group * pack.size + code
            counts = np.bincount(key, minlength=groups * pack.size)
            for n, column in enumerate(columns):
                found = counts if column is None else np.bincount(key, column, groups * pack.size)
                for feature, own_sums in pack.by_feature(found.reshape(groups, pack.size)):
                    table[:, starts[feature] : starts[feature] + own_sums.shape[1], n] = own_sums
        return table


def _without_target(target: Callable) -> Callable:
    return lambda rows: (np.zeros(len(rows.label)), target(rows)[1])


@dataclass
class Grown:
    """A fitted tree or cut: splits and the sums of every node, and what the first pass measured besides."""

    splits: dict[int, S.Split]
    sums: dict[int, np.ndarray]
    extra: np.ndarray


def grow(ranges: S.Ranges, kind: str, depth: int, model: int, target: Callable, extra: Callable | None = None, only: int | None = None) -> Steps:
    """Grow one tree, or find one stump (depth 1), level by level.

    Of two children only the smaller one is summed up; the other has what is
    left of their parent. Growth stops at ``depth``, at a node with one target
    value, and at a node in which no feature has two values.
    """
    splits: dict[int, S.Split] = {}
    sums: dict[int, np.ndarray] = {}
    held: dict[int, np.ndarray] = {}
    measured = np.zeros(0)
    level = [1]
    for step in range(depth):
        route = None
        if step:
            route = Forest(step)
            route.add({n: (s.feature, s.threshold) for n, s in splits.items()}, {})
        summed = level if not step else [n if sums[n][3] <= sums[n ^ 1][3] else n ^ 1 for n in level if n % 2 == 0]
        read = LevelSums(kind, ranges.size, model, route, level, sorted(summed), target, extra if not step else None)
        found, least = yield Measure(read)
        tables = found[len(level) : len(level) + len(summed) * ranges.size * S.SUMS].reshape(len(summed), ranges.size, S.SUMS)
        if not step:
            measured = found[len(level) + tables.size :]
        tables = dict(zip(sorted(summed), tables))
        for node in level:
            if node not in tables:
                tables[node] = S.without_residue(kind, held[node // 2] - tables[node ^ 1])
        held = tables
        low, high = least.reshape(2, len(level))
        upto = ranges.running(np.stack([tables[n] for n in level])) if ranges.size else np.zeros((len(level), 0, S.SUMS))
        searches = {}
        constant = None
        for n, node in enumerate(level):
            if not step:
                sums[node] = upto[n][ranges.last[0]] if ranges.size else np.zeros(S.SUMS)
            if low[n] >= -high[n] and kind == S.SSE_STUMP:
                # With one target value every cut is as good: nothing is left to tell them apart but the tie rule.
                constant, upto = low[n], upto * np.array([1, 0, 0, 1])
            if sums[node][3] and (low[n] < -high[n] or kind not in S.BETWEEN_VALUES):
                searches[node] = S.NodeSearch(kind, ranges, node, upto[n], tables[node], only)
        opened = {node: [] for node in searches}
        runs = [run for found in searches.values() for run in found.runs]
        if runs:
            answer = yield Opening(kind, runs, read.node_of, target if constant is None else _without_target(target), model)
            for run, cuts in zip(runs, answer):
                opened[run.node] += cuts
        level = []
        for node, found in searches.items():
            cut = found.winner(opened[node])
            if cut is not None:
                if constant is not None:
                    cut.left = cut.left[0] * np.array([1, constant, constant**2, 0]) + cut.left * np.array([0, 0, 0, 1])
                splits[node] = cut
                sums[2 * node], sums[2 * node + 1] = cut.left, S.without_residue(kind, sums[node] - cut.left)
                level += [2 * node, 2 * node + 1]
        level.sort()
        if not level:
            break
    return Grown(splits, sums, measured)
