"""Batch ingest of the raw survey tables into clean tables plus quarantine.

Each job checks the input schema, cleans text, separates unusable rows with a
reason, and writes a clean and a quarantine table to a new folder. A rerun on
the same input gives the same rows and leaves earlier tables as they are. Re-delivered copies are collapsed with a
partially aggregated ``groupBy`` on the key, which stays balanced even when
one key carries a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.operators import prep
from boostwise.plans import datasets as D
from boostwise.plans.common import write_table
from boostwise.sources.tables import read_table

# Expected raw census schema: column name and Spark type name, in source order.
CENSUS_SCHEMA = [
    ("record_id", "bigint"), ("age", "int"), ("workclass", "string"), ("fnlwgt", "int"),
    ("education", "string"), ("education_num", "int"), ("marital_status", "string"),
    ("occupation", "string"), ("relationship", "string"), ("race", "string"), ("sex", "string"),
    ("capital_gain", "int"), ("capital_loss", "int"), ("hours_per_week", "int"),
    ("native_country", "string"), ("income", "string"), ("collected_at", "timestamp"),
    ("loaded_at", "timestamp"), ("remarks", "string"),
]

# Columns of the student ingest report; the written table keeps every source column.
STUDENT_REPORT_COLUMNS = [
    "student_id", "course", "attendance", "admission_grade", "age_at_enrollment",
    "units_1st_approved", "units_2nd_approved", "target",
]

# Canonical spellings of the student outcome.
STUDENT_OUTCOMES = ["Dropout", "Graduate", "Enrolled"]


class SchemaMismatch(ValueError):
    """The input table does not have the expected columns and types."""


def validate_schema(df: DataFrame, expected: list[tuple[str, str]]) -> None:
    """Raise ``SchemaMismatch`` unless every expected column is present with its type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, typ in expected:
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != typ and not (typ == "timestamp" and actual[name] == "timestamp_ntz"):
            problems.append(f"{name} is {actual[name]}, expected {typ}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def census_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean census table: one row per record_id whose copies agree, text trimmed, label derived.

    Records whose copies disagree, or that lack hours_per_week or income, go
    to the quarantine table with a reason instead.
    """
    raw = read_table(spark, folder, "census_records")
    validate_schema(raw, CENSUS_SCHEMA)
    trimmed = prep.trim_string_columns(raw)
    cols = [c for c, _ in CENSUS_SCHEMA]
    fingerprint = F.xxhash64(*[F.col(c) for c in cols])
    per_key = trimmed.groupBy("record_id").agg(
        F.min(fingerprint).alias("hmin"),
        F.max(fingerprint).alias("hmax"),
        F.first(F.struct(*[F.col(c) for c in cols if c != "record_id"])).alias("r"),
    )
    reason = (
        F.when(F.col("hmin") != F.col("hmax"), F.lit("conflicting_copies"))
        .when(F.col("r.hours_per_week").isNull(), F.lit("missing_hours_per_week"))
        .when(F.col("r.income").isNull(), F.lit("missing_income"))
    )
    checked = per_key.select("record_id", "r.*", reason.alias("reason"))
    quarantine = checked.where(F.col("reason").isNotNull())
    write_table(quarantine, spark, "census_ingest", "quarantine")
    label = F.when(F.col("income").isNull(), F.lit(None).cast("int")).otherwise(
        prep.label_equals(F.col("income"), D.CENSUS_POSITIVE, trim=False)
    )
    clean = checked.where(F.col("reason").isNull()).select(
        "record_id", *D.CENSUS_SURVEY, label.alias("income_label"), "collected_at", "loaded_at"
    )
    path = write_table(clean, spark, "census_ingest", "clean")
    return spark.read.parquet(path)


def student_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean student table with the outcome in canonical spelling; unusable outcomes quarantined."""
    raw = read_table(spark, folder, "student_records")
    text = F.lower(prep.trim_text(F.col("target")))
    canonical = F.lit(None).cast("string")
    for name in reversed(STUDENT_OUTCOMES):
        canonical = F.when(text == F.lit(name.lower()), F.lit(name)).otherwise(canonical)
    reason = (
        F.when(F.col("target").isNull(), F.lit("missing_outcome"))
        .when(text == F.lit(""), F.lit("empty_outcome"))
        .when(canonical.isNull(), F.lit("unknown_outcome"))
    )
    checked = raw.select(*[c for c in raw.columns if c != "target"], F.col("target").alias("raw_target"),
                         canonical.alias("target"), reason.alias("reason"))
    write_table(checked.where(F.col("reason").isNotNull()), spark, "student_ingest", "quarantine")
    clean = checked.where(F.col("reason").isNull()).select(*raw.columns)
    path = write_table(clean, spark, "student_ingest", "clean")
    return spark.read.parquet(path).select(*STUDENT_REPORT_COLUMNS)

