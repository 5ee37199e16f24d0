"""Readers for the workload's inputs: Parquet tables, delimited text and vector tables."""

from boostwise.sources.tables import read_table
from boostwise.sources.delimited import (
    DEFAULT_MISSING_TOKENS,
    csv_header_scan,
    csv_named_scan,
    csv_padded_scan,
)
from boostwise.sources.vectors import vector_table_scan

__all__ = [
    "read_table",
    "DEFAULT_MISSING_TOKENS",
    "csv_header_scan",
    "csv_named_scan",
    "csv_padded_scan",
    "vector_table_scan",
]
