"""Shared plumbing for jobs: result frames, table writes and a per-session model cache."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boostwise.runtime import output_path, run_tag

_MODEL_CACHE: dict[tuple, object] = {}


def rows_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small result frame (one row per round, metric or node) with a fixed schema."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def write_table(df: DataFrame, spark: SparkSession, job: str, name: str) -> str:
    """Write ``df`` as Parquet to a folder of its own and return its path.

    No later write replaces it, so a result that reads the path lazily, or a
    cached fit that keeps it, always sees the rows of its own input.
    """
    path = output_path(spark, job, f"run-{run_tag()}", name)
    df.write.parquet(path)
    return path


def cached_model(spark: SparkSession, key: tuple, fit: Callable[[], object]) -> object:
    """Fit once per session and key; later jobs reuse the small fitted model."""
    full = (spark.sparkContext.applicationId, *key)
    if full not in _MODEL_CACHE:
        _MODEL_CACHE[full] = fit()
    return _MODEL_CACHE[full]


def peek_model(spark: SparkSession, key: tuple) -> object | None:
    """The model already fitted in this session under ``key``, if any; never fits."""
    return _MODEL_CACHE.get((spark.sparkContext.applicationId, *key))


DEFAULT_SEED = 42


def setting_key(folder: str, dataset: str, family: str, learner: str, rounds: int,
                depth: int | None = None, rate: float | None = None, share: float = 0.5,
                seed: int | None = DEFAULT_SEED) -> tuple:
    """Cache key of one experiment setting: a job and the sweep that fit the same setting share it.

    An unseeded setting uses the default seed, so it names the same split.
    """
    return (
        "setting", folder, dataset, family, learner, int(rounds),
        int(depth) if depth is not None else None,
        float(rate) if rate is not None else None,
        float(share),
        int(seed) if seed is not None else DEFAULT_SEED,
    )
