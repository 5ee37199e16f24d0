"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear model over words and word beginnings is trained in numpy by
non-negative positive-unlabelled learning: the risk on unlabelled text is
corrected for the share of toxic documents hidden in it, and the corrected part
is kept from falling below zero, which would reward overfitting.

A text is as toxic as its worst passage. Passages have a fixed length, so that a
long text doesn't collect chance hits, and the more of them a text has, the
stronger the worst must be.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boostwise.llm.shared import map_batches, read_table

#: Bounds of the training sample, taken in the order of a hash of doc_id.
MAX_POSITIVE = 4_000
MAX_UNLABELLED = 16_000
MAX_FEATURES = 4_096
MIN_POSITIVE_DOCUMENTS = 3
#: A feature counts if its share of toxic examples exceeds that of other documents this many standard errors and times.
MIN_ERRORS, MIN_TIMES = 2.5, 3
THRESHOLD = 0.7
#: Words of a passage, and how far apart passages begin.
PASSAGE, STEP = 200, 100
#: The margin that the worst of n passages loses is this times the logarithm of n.
HANDICAP = 0.25
#: Times that the worst passage of each training text is chosen and the weights are learned from these.
CHOICES = 3
BEGINNINGS = range(5, 10)
EDGES = ".,;:!?…'\"“”„«»()[]{}#*$%&|<>-_/\\"
CACHED_WORDS = 1_000_000


class ToxicityModel(NamedTuple):
    bias: float
    weights: dict[str, float]


def word_features(word: str) -> list[str]:
    """The word without punctuation at its edges, and its beginnings marked with a hyphen."""
    word = word.strip(EDGES)
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n < len(word))] if word else []


def distinct_words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def passages(text: str | None) -> list[set[str]]:
    """Distinct words of each passage; a short or empty text is one passage."""
    words = (text or "").lower().split()
    return [set(words[at : at + PASSAGE]) for at in range(0, max(1, len(words) - STEP), STEP)]


class WordWeights(dict):
    """Weight of each word, the sum over its features; worked out when a word is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        known = self[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return known


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of at most 4,000 documents labelled toxic and 16,000 others, outside the held-out third."""
    known = labels.where("toxic = 1").select(F.col("doc_id").alias("id")).distinct()
    ids = (docs.select(F.col("doc_id").alias("id")).where(F.col("id").isNotNull() & ~held_out(F.col("id")))
           .join(known.withColumn("positive", F.lit(True)), "id", "left").fillna(False, ["positive"]))
    order = (F.xxhash64("id"), F.col("id"))
    sample = (ids.where("positive").orderBy(*order).limit(MAX_POSITIVE)
              .unionByName(ids.where("not positive").orderBy(*order).limit(MAX_UNLABELLED)))
    return docs.select("doc_id", "text").join(F.broadcast(sample.distinct()), F.col("doc_id") == F.col("id")).select("positive", "text")


def candidate_features(sample: DataFrame) -> list[str]:
    """The features whose document share among toxic examples most clearly exceeds that in other text."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for positive, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[positive].update({f for w in distinct_words(text) for f in word_features(w)})
        features = list(seen[True] | seen[False])
        yield pa.RecordBatch.from_arrays(
            [pa.array(features, pa.string()), *(pa.array([seen[kind][f] for f in features], pa.int64()) for kind in (True, False))],
            ["feature", "toxic", "other"])

    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    n_toxic, n_other = max(1, sizes.get(True, 0)), max(1, sizes.get(False, 0))
    toxic, other = F.col("toxic") / n_toxic, F.col("other") / n_other
    errors = (toxic - other) / F.sqrt(toxic / n_toxic + other / n_other)
    found = (map_batches(sample, tally, "feature string, toxic bigint, other bigint")
             .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where(F.col("toxic") >= MIN_POSITIVE_DOCUMENTS).withColumn("errors", errors)
             .where((F.col("errors") >= MIN_ERRORS) & (toxic >= MIN_TIMES * (other + 1 / n_other))))
    return [r["feature"] for r in found.orderBy(F.desc("errors"), "feature").limit(MAX_FEATURES).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); without toxic examples every score is 0."""
    trainable = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id")
    learned = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    prior, toxic = learned.agg(F.avg("toxic"), F.sum("toxic")).first()
    sample = training_sample(docs, learned).persist()
    features = candidate_features(sample) if prior else []
    if not features:
        sample.unpersist()
        return ToxicityModel(-np.inf, {})
    place = {f: n for n, f in enumerate(features)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                parts = passages(text.as_py())
                sizes.append(len(parts))
                # Passages with the same features count alike, so one of them is enough.
                found.append(list(dict.fromkeys(tuple(sorted(place[f] for w in words for f in word_features(w) if f in place)) for words in parts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(found, pa.list_(pa.list_(pa.int32())))], ["positive", "passages", "found"])

    table = map_batches(sample, rows, "positive boolean, passages int, found array<array<int>>").toArrow()
    sample.unpersist()
    known = min(float(prior), toxic / trainable.count())
    weights = learn_from_worst(table, len(features), float(prior), known)
    return ToxicityModel(float(weights[-1]), {f: float(w) for f, w in zip(features, weights) if w})


def learn_from_worst(table: pa.Table, n_features: int, prior: float, known: float) -> np.ndarray:
    """Weights and bias learned from the worst passage of each text, first the one with most features."""
    texts = pa.concat_arrays(table["found"].chunks)
    parts = texts.flatten()
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))
    part, feature = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy())), parts.flatten().to_numpy()
    handicap = HANDICAP * np.log(table["passages"].to_numpy())
    weights = np.ones(n_features + 1)
    for _ in range(CHOICES):
        order = np.lexsort((-np.bincount(part, weights[feature], len(parts)), text))
        worst = np.zeros(len(parts), bool)
        worst[order[np.searchsorted(text, np.arange(len(texts)))]] = True
        chosen = worst[part]
        weights = learn(table["positive"].to_numpy(), text[part[chosen]], feature[chosen], n_features, prior, known, handicap)
    return weights


def learn(positive: np.ndarray, owner: np.ndarray, feature: np.ndarray, n_features: int, prior: float,
          known: float, handicap: np.ndarray | float = 0.0, steps: int = 400, rate: float = 0.05, decay: float = 3e-4) -> np.ndarray:
    """Weights and, last, the bias of a linear classifier with least non-negative positive-unlabelled logistic risk.

    ``owner`` and ``feature`` list the documents' features. ``prior`` is the share
    of toxic documents in all text. Unlabelled text stands for all text, so the
    toxic examples take part in it by their own share there, ``known``; the rest
    of ``prior`` hides among the other documents. ``handicap`` is taken off each
    document's margin.
    """
    n = len(positive)
    toxic = positive / max(1, positive.sum())
    share = np.where(positive, known / max(1, positive.sum()), (1 - known) / max(1, (~positive).sum()))
    weights, mean, spread = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior)) if prior < 1 else 1.0
    for step in range(1, steps + 1):
        margin = np.bincount(owner, weights[feature], n) + weights[-1] - handicap
        score = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss = np.logaddexp(0, margin)
        unlabelled = (share - prior * toxic) @ loss
        slope = (share - prior * toxic) * score
        slope = prior * toxic * (score - 1) + slope if unlabelled >= 0 else -slope
        gradient = np.append(np.bincount(feature, slope[owner], n_features), slope.sum()) + decay * np.append(weights[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add the column ``name`` with the score from 0 to 1 of each text's worst passage; a null text counts as empty."""

    def margin(text: str | None, weigh: Callable[[str], float]) -> float:
        parts = passages(text)
        return model.bias + max(sum(map(weigh, words)) for words in parts) - HANDICAP * math.log(len(parts))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = WordWeights(model.weights).__getitem__
        for batch in batches:
            margins = [margin(text.as_py(), weigh) for text in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.clip(np.array(margins, float), -700, 700)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    kept = docs.drop(name)
    return map_batches(kept, scored, T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of the labels outside the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
