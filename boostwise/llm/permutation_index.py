"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order. It is posted in the
inverted files of the first few of them; a query reads the files of its own
first pivots, ranks what it finds there by the footrule distance between the
two orders, and compares the best by their exact inner product. Popular pivots
are cut into blocks, so that no file has to fit one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boostwise.llm.shared import Scratch, map_batches, read_table

#: Pivots are vectors of the table, taken in the order of a hash of vec_id: this many times the square root of the rows, within the bounds.
PIVOT_FACTOR, MIN_PIVOTS, MAX_PIVOTS = 0.6, 16, 4096
#: Files that a vector is posted in, and the least number that a query reads.
POSTED, MIN_READ = 8, 16
#: A query reads this many times the square root of the number of files: with a fixed number, it would miss more neighbours the larger the table.
READ_FACTOR = 2
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000
#: Share of a block that the footrule ranking hands to the exact comparison for each query, and the least number.
RERANKED_SHARE, MIN_RERANKED = 0.5, 400
NEIGHBOURS = 20


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a vector that is neither null nor zero and has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def files_read(n_pivots: int) -> int:
    """Inverted files that a query reads; the order that represents a vector has twice as many pivots."""
    return min(n_pivots, max(MIN_READ, math.ceil(READ_FACTOR * math.sqrt(n_pivots))))


def nearest_pivots(vectors: DataFrame, pivots: np.ndarray, length: float) -> DataFrame:
    """Add ``pivots``, the places of the nearest pivots in order.

    A further coordinate gives every stored vector the same length, so that the
    nearest by inner product is also the nearest by angle.
    """

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.sqrt(np.maximum(0, length**2 - (pivots**2).sum(1)))
        for batch in batches:
            if not batch.num_rows:
                continue
            points = flat(batch.column(1))
            own = np.where(batch.column(2).to_numpy(zero_copy_only=False), 0.0, np.sqrt(np.maximum(0, length**2 - (points**2).sum(1))))
            near = points @ pivots.T + own[:, None] * rest
            count = min(2 * files_read(len(pivots)), len(pivots))
            best = np.argpartition(-near, count - 1, axis=1)[:, :count]
            order = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable"), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))],
                                             [*batch.schema.names, "pivots"])

    return map_batches(vectors, ordered, "vec_id bigint, embedding array<double>, query boolean, pivots array<int>")


def search_block(key: tuple, queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """The best stored vectors of one block of an inverted file for each query that reads it."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(stored):
        orders, points, ids = np.stack(stored["pivots"]), np.stack(stored["embedding"]), stored["vec_id"].to_numpy()
        places = np.full((len(ids), int(max(orders.max(), np.stack(queries["pivots"]).max())) + 1), orders.shape[1], np.int16)
        np.put_along_axis(places, orders, np.arange(orders.shape[1], dtype=np.int16)[None, :], 1)
        reranked = min(len(ids), max(MIN_RERANKED, int(RERANKED_SHARE * len(ids))))
        for query_id, order, point in zip(queries["vec_id"], queries["pivots"], queries["embedding"]):
            # Footrule: how far the query's pivots stand from their places in each stored order.
            moved = np.abs(places[:, order] - np.arange(len(order), dtype=np.int16)).sum(1)
            best = np.argpartition(moved, reranked - 1)[:reranked]
            best = best[ids[best] != query_id]
            score = points[best] @ point
            top = best[np.lexsort((ids[best], -score))[:NEIGHBOURS]]
            out["query_id"] += [query_id] * len(top)
            out["vec_id"] += ids[top].tolist()
            out["score"] += (points[top] @ point).tolist()
    return pd.DataFrame(out)


def nearest(vectors: DataFrame, queries_every: int = 20) -> DataFrame:
    """The nearest stored vectors, by inner product, of each vector whose vec_id ``queries_every`` divides.

    Returns query_id, rank from 1, vec_id and the exact score, ties by the
    smaller vec_id. Null and zero vectors, and vectors with a null or non-finite
    component, take no part. Rows that share a vec_id count once.
    """
    scratch = Scratch(vectors.sparkSession, "permutation-index")
    known = usable(vectors).dropDuplicates(["vec_id"]).withColumn("query", F.col("vec_id") % queries_every == 0)
    count, length = known.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).first()
    wanted = min(MAX_PIVOTS, max(MIN_PIVOTS, int(PIVOT_FACTOR * math.sqrt(count or 0))))
    pivots = np.array([r["embedding"] for r in known.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(wanted).collect()])
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], schema)
    stored = nearest_pivots(known.withColumn("query", F.lit(False)), pivots, math.sqrt(length))
    asked = nearest_pivots(known.where("query"), pivots, math.sqrt(length))

    posted = scratch.save(stored.select("vec_id", "embedding", "pivots", F.explode(F.slice("pivots", 1, POSTED)).alias("pivot")), "files")
    reads = scratch.save(asked.select("vec_id", "embedding", "pivots", F.explode(F.slice("pivots", 1, files_read(len(pivots)))).alias("pivot")), "reads")
    # At most MAX_PIVOTS rows.
    blocks = F.broadcast(posted.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    turns = F.broadcast(reads.groupBy("pivot").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("turns")))
    files = (posted.join(blocks, "pivot").join(turns, "pivot")
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))))
    asks = (reads.join(blocks, "pivot").join(turns, "pivot")
            .withColumn("turn", F.pmod(F.xxhash64("vec_id"), "turns")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    keys, columns = ["pivot", "block", "turn"], ["vec_id", "embedding", "pivots"]
    typed = lambda df: df.select(*[F.col(k).cast("bigint").alias(k) for k in keys], *columns)
    found = (typed(asks).groupBy(*keys).cogroup(typed(files).groupBy(*keys))
             .applyInPandas(search_block, "query_id bigint, vec_id bigint, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS)
            .select("query_id", "rank", "vec_id", "score"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, folder, "embeddings"))
