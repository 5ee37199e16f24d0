"""Tables that carry a ready-made numeric feature vector per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_table_scan(
    df: DataFrame,
    id_col: str,
    vector_col: str = "features",
    label_col: str = "label",
    length: int | None = None,
) -> DataFrame:
    """Flatten an array column into ``(row_id, feature, value, label)`` rows.

    Only rows whose vector is non-null (and, when ``length`` is given, exactly
    that long) are used; element values pass through unchanged, NaN included.
    """
    vec = F.col(vector_col).cast("array<double>")
    keep = vec.isNotNull()
    if length is not None:
        keep = keep & (F.size(vec) == length)
    return df.where(keep).select(
        F.col(id_col).alias("row_id"),
        F.posexplode(vec).alias("feature", "value"),
        F.col(label_col).alias("label"),
    ).select("row_id", F.col("feature").cast("int"), "value", "label")
