"""Ranked lexical search of all documents for a set of items, with each distinct term bag scored once.

Documents are reduced to the terms that items use. Texts with equal term counts
and equal length norm get equal scores for every item, so they form one class:
classes are found by hash and verified by their full counts, scored once, and
only those that reach an item's best are expanded to their members again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boostwise.llm.shared import Scratch, join_measured, map_batches, read_table

#: Item terms that are searched for at once; more are searched for in further blocks of items.
BLOCK_TERMS = 500_000
#: Bytes of a text that are split at once.
SPAN = 1 << 20
#: Scores and term places that a task holds at once.
CELLS = 4_000_000
#: A-Z in lower case; every ASCII character other than letters and digits is a gap.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
BAG = ["print", "m", "terms", "counts"]


class ItemTerms(NamedTuple):
    """The items of one block: their ids, the number of each term, and the items (places in ``ids``) of each term."""

    ids: np.ndarray
    numbers: dict[bytes, int]
    items: list[list[int]]


def split_terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text, one long stretch after the other."""
    data, start = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES), 0
    while start < len(data):
        gap = data.find(b" ", start + SPAN)
        stop = gap if gap >= 0 else len(data)
        yield data[start:stop].split()
        start = stop


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct (item_id, term); an item of several rows has the terms of all of them."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = sorted({term for part in split_terms(text.as_py()) for term in part})
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(found), pa.int64()), pa.array(found, pa.binary())], ["item_id", "term"])

    known = items.where("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    return map_batches(known, terms, "item_id bigint, term binary").distinct()


def block_terms(rows: list) -> ItemTerms:
    ids = np.array(sorted({r["item_id"] for r in rows}), np.int64)
    numbers = {term: n for n, term in enumerate(sorted({bytes(r["term"]) for r in rows}))}
    items: list[list[int]] = [[] for _ in numbers]
    for row in rows:
        items[numbers[bytes(row["term"])]].append(int(np.searchsorted(ids, row["item_id"])))
    return ItemTerms(ids, numbers, items)


def term_bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, all terms of the text (n), and the item terms in it (terms, ascending) with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                size, bag = 0, Counter()
                for part in split_terms(text.as_py()):
                    size += len(part)
                    bag.update(filter(known.__contains__, part))
                found = sorted((known[term], count) for term, count in bag.items())
                sizes.append(size)
                terms.append([term for term, _ in found])
                counts.append([count for _, count in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "counts"])

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_batches(columns, bags, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def best_of_each(item: np.ndarray, score: np.ndarray, doc: np.ndarray, most: int) -> np.ndarray:
    """Places of each item's ``most`` rows with the highest score, ties to the smaller document."""
    order = np.lexsort((doc, -score, item))
    ranked = item[order]
    first = np.flatnonzero(np.diff(ranked, prepend=-1))
    return order[np.arange(len(ranked)) - np.repeat(first, np.diff(first, append=len(ranked))) < most]


def scored_classes(classes: DataFrame, items: ItemTerms, weights: np.ndarray, most: int) -> DataFrame:
    """Each task's best ``most`` classes of each item: item_id, score, doc_id (the smallest member), print."""
    # The items of term t are places[starts[t] : starts[t] + spread[t]].
    spread = np.array([len(found) for found in items.items], np.int64)
    lookup = (items.ids, np.array([i for found in items.items for i in found], np.int64), spread, np.cumsum(spread) - spread, weights)
    shared = classes.sparkSession.sparkContext.broadcast(lookup)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, spread, starts, weights = shared.value
        best = [np.zeros(0, np.int64)] * 4
        step = max(1, CELLS // (1 + len(ids) + len(places)))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                doc, mark, norm = (part.column(n).to_numpy() for n in ("doc_id", "print", "m"))
                lists, counts = part.column("terms"), part.column("counts").flatten().to_numpy()
                terms, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                worth = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[row]))
                times = spread[terms]
                place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - starts[terms], times)
                scores = np.zeros(len(part) * len(ids), np.int64)
                np.add.at(scores, np.repeat(row, times) * len(ids) + places[place], np.repeat(worth, times))
                cell = np.flatnonzero(scores)
                row, item = np.divmod(cell, len(ids))
                best = [np.concatenate(pair) for pair in zip(best, (item, scores[cell], doc[row], mark[row]))]
                kept = best_of_each(best[0], best[1], best[2], most)
                best = [values[kept] for values in best]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[best[0]], *best[1:])], ["item_id", "score", "doc_id", "print"])

    return map_batches(classes, score, "item_id bigint, score bigint, doc_id bigint, print bigint")


def search_block(docs: DataFrame, items: ItemTerms, scratch: Scratch, name: str, most: int) -> DataFrame:
    """The ``most`` best documents of each item of a block."""
    bags = scratch.save(term_bags(docs, items.numbers), f"bags-{name}")
    size, total = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = {r["term"]: r["count"] for r in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * holding.get(term, 0) + 1))) for term in range(len(items.numbers))], np.int64)

    normed = (bags.where("size(terms) > 0 and doc_id is not null")
              .withColumn("m", F.expr(f"10 + (90 * n * {size}L) div {total or 1}L"))
              .withColumn("print", F.xxhash64("m", "terms", "counts")))
    classes = normed.groupBy(*BAG).agg(F.min("doc_id").alias("doc_id"))

    def ranked(df: DataFrame, group: list[str], *order) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)

    best = scratch.save(ranked(scored_classes(classes, items, weights, most), ["item_id"], F.desc("score"), "doc_id").drop("rank")
                        .withColumnRenamed("doc_id", "class"), f"best-{name}")
    # The classes that some item ranks, at most ``most`` for each item, and the first members of each of them.
    wanted = best.select("class", F.col("print").alias("mark")).distinct()
    bag = join_measured(normed, wanted, (F.col("doc_id") == F.col("class")) & (F.col("print") == F.col("mark"))).select("class", *BAG).distinct()
    members = join_measured(normed.select("doc_id", *BAG), bag, BAG).select("class", "print", "doc_id")
    found = ranked(members, ["class", "print"], "doc_id").drop("rank").join(best, ["class", "print"])
    return ranked(found, ["item_id"], F.desc("score"), "doc_id").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of
    ASCII letters and digits and of all characters beyond ASCII, A-Z in lower
    case. Equal scores rank by doc_id. Null and empty texts have no terms. A
    repeated document row is a document of its own; one without a doc_id counts
    in the statistics and is never returned. Items without an id or without
    terms have no rows, and rows of one item_id are one item.
    """
    scratch = Scratch(docs.sparkSession, "ranked-search")
    terms = scratch.save(item_terms(items), "terms")
    blocks = max(1, -(-terms.count() // BLOCK_TERMS))
    parts = [search_block(docs, block_terms(terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()), scratch, str(block), most)
             for block in range(blocks)]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
