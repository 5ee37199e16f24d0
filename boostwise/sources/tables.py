"""Parquet table access by folder and table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` lazily; filters and projections reach the scan."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
