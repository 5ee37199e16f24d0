"""A portable seeded hash that maps a key to [0, 1).

u(seed, k) is the first 8 hex digits of md5(seed || ':' || k) read as an
unsigned 32-bit integer and divided by 2^32. It depends only on the key, so a
split built on it is reproducible across partitionings, engines and reruns,
and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(key: Column | str, seed: int | str = 42) -> Column:
    """Return u(seed, key) as a DOUBLE column in [0, 1)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(TWO_POW_32)
