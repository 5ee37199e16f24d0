"""Document quality from a linear-chain conditional random field that labels every line good or bad.

A line's features are shares of symbols, capitals and the like, in ranges; its
neighbours' features count too. The chain is learned from documents of known
quality, whose lines all take the document's label. Forward and backward passes
give each line's probability of being good, and a document's score is their mean,
weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boostwise.llm.shared import map_batches, read_table

#: Bounds of the training sample: labelled documents, taken in the order of a hash of doc_id, and their lines.
MAX_DOCUMENTS = 8_000
MAX_LINES = 2_000
THRESHOLD = 0.5
#: Characters whose lines are described at once.
SPAN = 1 << 21

#: Bytes that are counted in each line.
COUNTED = [b"#*$%&|<>", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), b".,;:!?"]
#: Where a new range of each feature begins: symbols, capitals among ASCII letters, digits, punctuation, distinct words
#: (all shares), bytes for each word, bytes, and whether the text had the line before.
EDGES = [
    [1e-9, 0.01, 0.03, 0.08, 0.15, 0.25],
    [1e-9, 0.05, 0.1, 0.2, 0.4, 0.7],
    [1e-9, 0.01, 0.03, 0.1, 0.3],
    [1e-9, 0.01, 0.03, 0.06, 0.1, 0.2],
    [0.1, 0.3, 0.5, 0.7, 0.85, 0.95],
    [2, 4, 5, 6, 7, 9, 14],
    [1, 8, 20, 50, 120, 300, 1000],
    [0.5],
]
#: Ranges of a feature, with one for a neighbour that doesn't exist.
RANGES = max(map(len, EDGES)) + 2
WEIGHTS = 3 * len(EDGES) * RANGES


class LineModel(NamedTuple):
    """Weights of the ranges of the line before, the line and the line after, a bias, and the worth of each change of label."""

    weights: np.ndarray
    bias: float
    changes: np.ndarray


class Lines(NamedTuple):
    """Lines of several texts in a row: the place in the weights of each of their ranges, their lengths, lines of each text."""

    places: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray


def text_lines(text: str | None) -> list[str]:
    """Lines with more than white space; one empty line for a text without any."""
    return [line for line in (text or "").split("\n") if line and not line.isspace()] or [""]


def describe(lines: list[str], seen: list[bool]) -> np.ndarray:
    """The range of each feature of each line."""
    coded = [line.encode("utf-8", "surrogatepass") for line in lines]
    ends = np.cumsum([len(line) for line in coded])
    data, starts = np.frombuffer(b"".join(coded), np.uint8), np.concatenate(([0], ends[:-1])).astype(np.int64)
    counts = []
    for kind in COUNTED:
        running = np.concatenate(([0], np.cumsum(np.isin(np.arange(256), list(kind))[data], dtype=np.int64)))
        counts.append(running[ends] - running[starts])
    symbols, capitals, small, digits, points = counts
    words = [line.split() for line in lines]
    n_words, distinct = np.array([len(w) for w in words]), np.array([len(set(w)) for w in words])
    size = ends - starts
    values = [symbols / np.maximum(1, size), capitals / np.maximum(1, capitals + small), digits / np.maximum(1, size), points / np.maximum(1, size),
              distinct / np.maximum(1, n_words), size / np.maximum(1, n_words), size, np.array(seen, float)]
    return np.stack([np.searchsorted(edges, value, side="right") for edges, value in zip(EDGES, values)], axis=1).astype(np.uint8)


def described_lines(texts: list[str | None]) -> Lines:
    """Features of all lines of ``texts``, with those of the lines beside them in the same text."""
    ranges, lengths, sizes = [], [], []
    waiting: list[str] = []
    repeats: list[bool] = []
    held = 0

    def flush() -> None:
        if waiting:
            ranges.append(describe(waiting, repeats))
            waiting.clear()
            repeats.clear()

    for text in texts:
        lines, known = text_lines(text), set()
        sizes.append(len(lines))
        for line in lines:
            waiting.append(line)
            repeats.append(line in known)
            known.add(line)
            lengths.append(max(1, len(line)))
            held += len(line)
            if held >= SPAN:
                flush()
                held = 0
    flush()
    own, sizes = np.concatenate(ranges), np.array(sizes, np.int64)
    before, after = np.full_like(own, RANGES - 1), np.full_like(own, RANGES - 1)
    before[1:], after[:-1] = own[:-1], own[1:]
    last = np.cumsum(sizes) - 1
    before[last - sizes + 1], after[last] = RANGES - 1, RANGES - 1
    places = np.concatenate([before, own, after], axis=1).astype(np.int32) + np.arange(3 * len(EDGES), dtype=np.int32) * RANGES
    return Lines(places, np.array(lengths, np.int64), sizes)


def chain_passes(odds: np.ndarray, sizes: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that each line is good by itself and all lines before it, and by all lines after it."""
    order = np.argsort(-sizes, kind="stable")
    starts, longest = (np.cumsum(sizes) - sizes)[order], sizes[order]
    lasting = np.searchsorted(-longest, -np.arange(1, longest[0] + 1), side="right")
    forward, backward = odds.copy(), np.zeros_like(odds)
    for at in range(1, len(lasting)):
        line = starts[: lasting[at]] + at
        earlier = forward[line - 1]
        forward[line] += np.logaddexp(changes[0, 1], changes[1, 1] + earlier) - np.logaddexp(changes[0, 0], changes[1, 0] + earlier)
    for at in range(len(lasting) - 2, -1, -1):
        line = starts[: lasting[at + 1]] + at
        later = odds[line + 1] + backward[line + 1]
        backward[line] = np.logaddexp(changes[1, 0], changes[1, 1] + later) - np.logaddexp(changes[0, 0], changes[0, 1] + later)
    return forward, backward


def share(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def learn_chain(lines: Lines, good: np.ndarray, steps: int = 120, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """The chain under which the labels of ``good``, one for each text and all its lines, are likeliest."""
    n, label = len(lines.sizes), np.repeat(good.astype(float), lines.sizes)
    linked = np.ones(len(label), bool)
    linked[np.cumsum(lines.sizes) - 1] = False
    here = np.flatnonzero(linked)
    known = np.bincount((2 * label[here] + label[here + 1]).astype(int), minlength=4)
    values, mean, spread = (np.zeros(WEIGHTS + 5) for _ in range(3))
    for step in range(1, steps + 1):
        weights, bias, changes = values[:WEIGHTS], values[WEIGHTS], values[WEIGHTS + 1 :].reshape(2, 2)
        odds = weights[lines.places].sum(axis=1) + bias
        forward, backward = chain_passes(odds, lines.sizes, changes)
        missing = label - share(forward + backward)
        # Probabilities of the labels of each two lines in a row.
        before, after = forward[here], odds[here + 1] + backward[here + 1]
        pairs = np.stack([0 * before + changes[0, 0], after + changes[0, 1], before + changes[1, 0], before + after + changes[1, 1]])
        pairs = np.exp(pairs - pairs.max(axis=0, initial=-np.inf))
        gradient = np.concatenate([np.bincount(lines.places.ravel(), np.repeat(missing, lines.places.shape[1]), WEIGHTS),
                                   [missing.sum()], known - (pairs / pairs.sum(axis=0)).sum(axis=1)]) / n - decay * values
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return LineModel(values[:WEIGHTS], float(values[WEIGHTS]), values[WEIGHTS + 1 :].reshape(2, 2))


def text_scores(texts: list[str | None], model: LineModel) -> np.ndarray:
    """The share of each text, by length, that is good."""
    lines = described_lines(texts)
    forward, backward = chain_passes(model.weights[lines.places].sum(axis=1) + model.bias, lines.sizes, model.changes)
    starts = np.cumsum(lines.sizes) - lines.sizes
    return np.add.reduceat(share(forward + backward) * lines.lengths, starts) / np.add.reduceat(lines.lengths, starts)


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_line_labels(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1), but for the held-out third.

    At most 8,000 documents of at most 2,000 lines are learned from. Without
    labels every line is as likely good as bad.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").cast("boolean").alias("good"))
             .orderBy(F.xxhash64("id"), "id").limit(MAX_DOCUMENTS))
    sample = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("id")).select("good", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for good, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines = described_lines([text.as_py()])
                if len(lines.lengths) <= MAX_LINES:
                    yield pa.RecordBatch.from_arrays([pa.array([good]), pa.array([lines.places.tobytes()], pa.binary())], ["good", "places"])

    table = map_batches(sample, rows, "good boolean, places binary").orderBy("places", "good").toArrow()
    if not len(table):
        return LineModel(np.zeros(WEIGHTS), 0.0, np.zeros((2, 2)))
    found = [np.frombuffer(places, np.int32).reshape(-1, 3 * len(EDGES)) for places in table["places"].to_pylist()]
    lines = Lines(np.concatenate(found), np.zeros(0), np.array([len(places) for places in found]))
    return learn_chain(lines, table["good"].to_numpy())


def score_line_labels(docs: DataFrame, model: LineModel, name: str = "line_quality") -> DataFrame:
    """Add the column ``name`` with the quality from 0 to 1 of each text; a null text counts as empty, and that as one empty line."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, texts, held = [], [], 0
            for text in batch.column("text"):
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= SPAN:
                    scores.append(text_scores(texts, model))
                    texts, held = [], 0
            if texts:
                scores.append(text_scores(texts, model))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], [*batch.schema.names, name])

    kept = docs.drop(name)
    return map_batches(kept, scored, T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of the labels outside the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_line_labels(docs, read_table(spark, folder, "labels"))
    return score_line_labels(docs, model, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
