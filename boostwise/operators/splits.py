"""Reproducible train/test splits on a seeded hash of the row key.

The approximate split is a filter on ``u(seed, key) < share``: no shuffle, and
the same rows land in test on any engine and any partitioning. The exact split
puts exactly ``ceil(share * N)`` rows in test, the ones with the smallest
``(u, key)``. It histograms ``u`` into fine buckets (a partial aggregation),
finds the one boundary bucket on the Spark driver from the bucket counts, and
ranks rows only inside that bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boostwise.functions.hashing import unit_hash


def with_hash_split(df: DataFrame, key: str, test_share: float, seed: int = 42,
                    out_col: str = "is_test", keep_u: bool = False) -> DataFrame:
    """Add ``is_test = u(seed, key) < test_share`` (and ``u`` when ``keep_u``)."""
    u = unit_hash(F.col(key), seed)
    if keep_u:
        return df.withColumn("u", u).withColumn(out_col, F.col("u") < F.lit(float(test_share)))
    return df.withColumn(out_col, u < F.lit(float(test_share)))


def _boundary(counts: list[tuple], want: int) -> tuple:
    """(group, rank inside it) of the ``want``-th row over groups sorted ascending."""
    below = 0
    for g, c in counts:
        if below + c >= want:
            return g, want - below
        below += c
    raise ValueError("fewer rows than wanted")


def with_exact_split(df: DataFrame, key: str, test_share: float, seed: int = 42,
                     out_col: str = "is_test", buckets: int = 1 << 16) -> DataFrame:
    """Exactly ``ceil(test_share * N)`` test rows: the smallest ``(u, key)``.

    The cut row is found with small, bounded jobs whatever N is: a histogram
    of ``u`` over ``buckets`` ranges (a partial aggregation, at most
    ``buckets`` rows reach the Spark driver); a histogram of the exact hash
    values inside the one boundary range (``u`` is a 32-bit value, so at most
    2^32 / ``buckets`` groups); and, among the few rows sharing the boundary
    hash value, an ordering by key. The split itself is the filter
    ``(u, key) <= cut``: no join and no shuffle of the table.
    """
    u = unit_hash(F.col(key), seed)
    bucket = F.least(F.floor(u * F.lit(buckets)).cast("int"), F.lit(buckets - 1))
    counts = sorted(
        (r["b"], r["count"]) for r in df.select(bucket.alias("b")).groupBy("b").count().collect()
    )
    n = sum(c for _, c in counts)
    want = math.ceil(test_share * n - 1e-9) if n else 0
    if want <= 0:
        return df.withColumn(out_col, F.lit(False))
    if want >= n:
        return df.withColumn(out_col, F.lit(True))
    b, rank = _boundary(counts, want)
    in_bucket = df.select(u.alias("u"), F.col(key).alias("k")).where(bucket == F.lit(b))
    values = sorted((r["u"], r["count"]) for r in in_bucket.groupBy("u").count().collect())
    cut_u, rank = _boundary(values, rank)
    keys = in_bucket.where(F.col("u") == F.lit(cut_u)).select("k").orderBy("k").limit(rank).collect()
    cut_k = keys[-1]["k"]
    is_test = (u < F.lit(cut_u)) | ((u == F.lit(cut_u)) & (F.col(key) <= F.lit(cut_k)))
    return df.withColumn(out_col, is_test)
