"""Delimited-text scans.

Spark's ``nullValue`` option takes a single token, while survey files use a
list of them. These scans therefore read every field as text, turn fields that
equal a missing token (after trimming) into NULL with one ``isin`` per column,
and then cast to the declared or inferred types. Everything stays a lazy
DataFrame plan except type inference, which is one aggregation over the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that a header-and-inference scan reads as missing by default: the empty
# field and the usual spellings of "not available".
DEFAULT_MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "nan", "NaN")

_INT_PATTERN = r"^[+-]?[0-9]+$"
_FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|Infinity|NaN)$"


def _null_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    tokens = list(tokens)
    return df.select(
        [
            F.when(F.trim(F.col(c)).isin(tokens), F.lit(None).cast("string"))
            .otherwise(F.col(c))
            .alias(c)
            for c in df.columns
        ]
    )


def _text_reader(spark: SparkSession, sep: str, header: bool, strip_leading: bool):
    return (
        spark.read.option("sep", sep)
        .option("header", str(header).lower())
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", str(strip_leading).lower())
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
    )


def _cast_all(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def csv_named_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    missing_tokens: Sequence[str] = ("?",),
    strip_leading_space: bool = False,
) -> DataFrame:
    """Headerless delimited text with caller-supplied names and types."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = _text_reader(spark, sep, False, strip_leading_space).schema(text_schema).csv(path)
    return _cast_all(_null_tokens(raw, missing_tokens), schema)


def csv_padded_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing_tokens: Sequence[str] = ("?",),
) -> DataFrame:
    """Headerless comma-plus-space text: the space after each comma is stripped."""
    return csv_named_scan(
        spark, path, schema, sep=",", missing_tokens=missing_tokens, strip_leading_space=True
    )


def infer_text_types(df: DataFrame) -> T.StructType:
    """Infer BIGINT, DOUBLE or STRING per text column in one aggregation.

    A column whose non-null values are all whole numbers becomes BIGINT, one
    whose values are all numbers becomes DOUBLE, anything else stays STRING.
    """
    checks = []
    for c in df.columns:
        col = F.col(c)
        checks.append(F.count_if(col.isNotNull() & ~col.rlike(_INT_PATTERN)).alias(f"{c}__i"))
        checks.append(F.count_if(col.isNotNull() & ~col.rlike(_FLOAT_PATTERN)).alias(f"{c}__f"))
    row = df.agg(*checks).collect()[0]
    fields = []
    for c in df.columns:
        if row[f"{c}__i"] == 0:
            fields.append(T.StructField(c, T.LongType()))
        elif row[f"{c}__f"] == 0:
            fields.append(T.StructField(c, T.DoubleType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


def csv_header_scan(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
) -> DataFrame:
    """Delimited text with a header row; names from the header, types inferred."""
    raw = _text_reader(spark, sep, True, False).csv(path)
    cleaned = _null_tokens(raw, missing_tokens)
    return _cast_all(cleaned, infer_text_types(cleaned))
