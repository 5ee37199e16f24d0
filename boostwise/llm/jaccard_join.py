"""Exact Jaccard self-join of documents on word shingles, with a light and a heavy way.

Small sets enumerate their subsets of fixed sizes: two sets that are similar
enough share one of them. Large sets scan inverted lists: each set posts its
rarest shingles, and similar sets meet in at least one list. The boundary is
the size up to which enumeration costs less. Rarity comes from a table of
counters over all shingles of all documents, so that a passage shared by many
documents is posted last and hardly ever leads to a comparison.

A list of near copies isn't expanded into all pairs. Its best connected member
is compared with the others first; further pairs are compared only where they
could still join two groups and their sketches leave room for enough similarity,
so no link between groups is lost.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.llm.components import components
from boostwise.llm.shared import Scratch, map_batches, read_table

COUNTERS = 1 << 20
BLOCK = 1 << 12
#: Words of 64 bits in a set's sketch.
SKETCH = 4
#: Bytes of a text that are hashed at once.
SPAN = 1 << 20
SPACE = re.compile(rb"\s")
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A random number for each byte value; A-Z have those of a-z.
BYTE_CODES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)
BYTE_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
RADIX = 0x9E3779B97F4A7C15
#: Odd multipliers of the places in a shingle.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                   0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 to base ** (count - 1), modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Shingler:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text shorter than a shingle is one shingle; one without words
    has none.
    """

    def __init__(self, size: int):
        self.size = size
        self.grow(2 * SPAN)

    def grow(self, length: int) -> None:
        self.scale, self.unscale = powers(RADIX, length), powers(pow(RADIX, -1, 2**64), length)

    def words(self, data: bytes) -> np.ndarray:
        """A hash of each word: its bytes as digits, from differences of running sums, scaled back to the word's start."""
        found, start = [np.zeros(0, np.uint64)], 0
        while start < len(data):
            gap = SPACE.search(data, start + SPAN)
            stop = gap.end() if gap else len(data)
            part = np.frombuffer(data, np.uint8, stop - start, start)
            if len(part) > len(self.scale):
                self.grow(len(part))
            edges = np.flatnonzero(np.diff(IS_SPACE[part], prepend=True, append=True))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(BYTE_CODES[part] * self.scale[: len(part)], out=sums[1:])
            found.append(mixed((sums[edges[1::2]] - sums[edges[::2]]) * self.unscale[edges[::2]]))
            start = stop
        return np.concatenate(found)

    def __call__(self, text: str | None) -> np.ndarray:
        codes = self.words((text or "").encode("utf-8", "surrogatepass"))
        size = min(self.size, len(codes))
        if not size:
            return codes
        total = np.full(len(codes) - size + 1, size, np.uint64)
        for place in range(size):
            total += codes[place : len(codes) - size + 1 + place] * PLACES[place]
        total = np.sort(mixed(total))
        return total[np.concatenate(([True], total[1:] != total[:-1]))]


def sketch(items: np.ndarray) -> list[int]:
    """Bits that say whether an odd number of the set's shingles falls on them.

    Two sketches differ in no more bits than the sets differ in shingles.
    """
    odd = np.bincount((items >> np.uint64(20)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def counted_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """One row for each document with its set size, fingerprint and sketch, and blocks of the shingle counters of each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counters = Shingler(shingle), np.zeros(COUNTERS, np.uint32)
        names = ["doc_id", "n", "print", "sketch", "block", "counts"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64())]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py())
                np.add.at(counters, (found >> np.uint64(44)).astype(np.int64), np.uint32(1))
                rows.append((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), sketch(found), None, None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for block in range(COUNTERS // BLOCK):
            part = counters[block * BLOCK : (block + 1) * BLOCK]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip((None, None, None, None, block, part.tolist()), kinds)], names)

    return map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), count,
                       "doc_id bigint, n bigint, print binary, sketch array<bigint>, block int, counts array<bigint>")


def shingle_counters(counted: DataFrame) -> np.ndarray:
    """The summed counters: a fixed number, whatever the corpus."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[block] = totals.get(block, 0) + counts.values.to_numpy()
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.int32()), pa.array([t.astype("<i8").tobytes() for t in totals.values()], pa.binary())], ["block", "counts"])

    blocks = counted.where("block is not null").select("block", "counts")
    summed = map_batches(blocks.repartition("block"), add, "block int, counts binary")
    counters = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
    for row in summed.toLocalIterator():
        counters[row["block"]] = np.frombuffer(row["counts"], "<i8")
    return counters.reshape(-1)


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size shares at least with any set that is ``percent`` similar."""
    return -(-percent * size // 100)


def light_boundary(counters: np.ndarray, percent: int, most: int = 24) -> int:
    """Sets smaller than this enumerate subsets: up to there that makes fewer rows than scanning the lists reads."""
    # Expected length of the list of a random occurrence, less what chance adds to its counter.
    total = counters.sum()
    length = 1 + max(0.0, float((counters.astype(float) ** 2).sum()) / max(1, total) - total / len(counters) - 1)
    for size in range(1, most):
        least = least_overlap(size, percent)
        if sum(math.comb(size, k) for k in range(least, size + 1)) > (size - least + 1) * length:
            return size
    return most


def postings(docs: DataFrame, shingle: int, percent: int, counters: np.ndarray) -> DataFrame:
    """Keys under which similar sets meet: fixed-size subsets of small sets, the rarest shingles of the others."""
    boundary = light_boundary(counters, percent)
    ranks = docs.sparkSession.sparkContext.broadcast(np.minimum(counters, 2**32 - 1).astype(np.uint32))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, rank = Shingler(shingle), ranks.value
        for batch in batches:
            keys, owners = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py())
                size = len(found)
                if not size:
                    continue
                least, before = least_overlap(size, percent), len(keys)
                if size < boundary:
                    # Sums of mixed hashes name the subsets; the size keeps them apart from single shingles.
                    keys += [mixed(np.array([mixed(found[list(s)]).sum() + np.uint64(len(s))]))
                             for k in range(least, size + 1) for s in itertools.combinations(range(size), k)]
                if size >= least_overlap(boundary, percent):
                    rarest = np.lexsort((found, rank[(found >> np.uint64(44)).astype(np.int64)]))
                    keys.append(found[rarest[: size - least + 1]])
                owners.append(np.full(sum(map(len, keys[before:])), doc_id))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], ["key", "doc"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), post, "key bigint, doc bigint")


def similar_pairs(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose shingle sets are ``percent`` similar, compared in full."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(shingle)
        for batch in batches:
            found = [shingles(text.as_py()).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc", "items"])

    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(needed, "doc_id", "left_semi")
    found = map_batches(texts, sets, "doc bigint, items array<bigint>")
    left = pairs.join(found.select(F.col("doc").alias("b"), F.col("items").alias("right")), "b")
    both = left.join(found.select(F.col("doc").alias("a"), F.col("items").alias("left")), "a")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b").distinct()


def similar_groups(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Groups of documents linked by similar shingle sets: doc_id, n_shingles, component_id; one row for each input row.

    ``docs`` has doc_id and text. Two documents link when their shared shingles
    are at least ``percent`` hundredths of all shingles of both. component_id is
    the smallest doc_id that links lead to. Null and empty texts, and texts
    without words, have no shingles and stand alone. Rows with one doc_id count
    as one document; a row without a doc_id has no component.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "jaccard-join")
    counted = scratch.save(counted_documents(docs, shingle), "counted")
    # Equal sets are one class, named by its smallest doc_id.
    rows = counted.where("n is not null").select("doc_id", "n", "print", "sketch")
    classes = rows.where("n > 0").groupBy("print").agg(F.min("doc_id").alias("class"))
    copies = (rows.where("n > 0 and doc_id is not null").join(classes, "print")
              .select(F.col("doc_id").alias("a"), F.col("class").alias("b")).where("a <> b"))

    posted = postings(docs, shingle, percent, shingle_counters(counted)).where("doc is not null")
    members = posted.join(copies.select(F.col("a").alias("doc")), "doc", "left_anti")
    shared = members.groupBy("key").agg(F.count("*").alias("length")).where("length > 1").select("key")
    # An id that stands for several texts has neither size nor sketch, and is compared in full.
    described = F.struct("n", "sketch")
    sketches = (rows.groupBy(F.col("doc_id").alias("doc")).agg(F.min(described).alias("least"), F.max(described).alias("most"))
                .select("doc", F.when(F.col("least") == F.col("most"), F.col("least")).alias("only")).select("doc", "only.n", "only.sketch"))
    lists = scratch.save(members.join(shared, "key").distinct().join(sketches, "doc"), "lists")

    # First, each list's member with most lists is compared with the others.
    def close(one: str, other: str) -> Column:
        """Whether two sets may be similar: by their sizes, and by the shingles that only one of them has, of which their sketches show some."""
        n, m = F.col(f"{one}n"), F.col(f"{other}n")
        apart = sum(F.bit_count(F.get(f"{one}sketch", F.lit(w)).bitwiseXOR(F.get(f"{other}sketch", F.lit(w)))) for w in range(SKETCH))
        possible = (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))
        return F.coalesce(possible, F.lit(True))

    degree = lists.groupBy("doc").agg(F.count("*").alias("degree"))
    hubs = (lists.join(degree, "doc").groupBy("key")
            .agg(F.max(F.struct("degree", (-F.col("doc")).alias("minus"), "n", "sketch")).alias("hub"))
            .select("key", (-F.col("hub.minus")).alias("hub"), F.col("hub.n").alias("hub_n"), F.col("hub.sketch").alias("hub_sketch")))
    spokes = scratch.save(lists.join(hubs, "key").where((F.col("doc") != F.col("hub")) & close("", "hub_"))
                          .select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct(), "spokes")
    links = scratch.save(similar_pairs(spokes, docs, shingle, percent), "links")

    # Then pairs of different groups in a list; one of the two is outside the list's largest group.
    roots = components(links, scratch, "first")
    grouped = lists.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    sizes = grouped.groupBy("key", "root").agg(F.count("*").alias("members"))
    main = sizes.groupBy("key").agg(F.max(F.struct("members", "root")).alias("main"), F.count("*").alias("groups"))
    mixed_lists = grouped.join(main.where("groups > 1").select("key", F.col("main.root").alias("main")), "key")
    outside = mixed_lists.where("root <> main").select("key", *[F.col(c).alias(f"x_{c}") for c in ("doc", "n", "root", "sketch")])
    across = (outside.join(mixed_lists, "key").where((F.col("root") != F.col("x_root")) & close("", "x_"))
              .select(F.greatest("doc", "x_doc").alias("a"), F.least("doc", "x_doc").alias("b")).distinct())
    tested = spokes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    further = scratch.save(across.join(tested, ["a", "b"], "left_anti"), "across")
    more = scratch.save(similar_pairs(further, docs, shingle, percent), "more")
    for name in ("lists", "spokes", "links", "across"):
        scratch.drop(name)

    final = components(roots.toDF("a", "b").union(more).union(copies), scratch, "last")
    return (rows.join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, 85 % similar."""
    return similar_groups(read_table(spark, folder, "documents").select("doc_id", "text"), shingle=4, percent=85)
