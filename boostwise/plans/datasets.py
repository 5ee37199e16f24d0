"""Preparation of the four survey tables into ``(id, features, label)`` frames.

Each function reads its table lazily, cleans it with the operators of
``boostwise.operators.prep`` and returns a ``Prepared`` frame whose
``features`` array follows a fixed, documented column order. Nothing is
collected except the small fitted state of encoders and scalers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boostwise.operators import prep
from boostwise.operators.splits import with_hash_split
from boostwise.sources.tables import read_table

# Survey columns of the census table, in source order; they are the 14 features.
CENSUS_SURVEY = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
    "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
    "hours_per_week", "native_country",
]
CENSUS_TEXT = [
    "workclass", "education", "marital_status", "occupation", "relationship", "race",
    "sex", "native_country",
]
CENSUS_NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CENSUS_POSITIVE = ">50K"

# The 13 heart measurements in source order, and the ones coded in numeric order.
HEART_FEATURES = [
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang",
    "oldpeak", "slope", "ca", "thal",
]
HEART_CODED = ["cp", "slope", "thal"]
HEART_MISSING_TOKEN = "?"

STUDENT_TEXT = ["course", "attendance"]
STUDENT_CLASSES = {"Dropout": 0, "Graduate": 1}
STUDENT_TARGET_TEXT = ["course", "attendance", "target"]

WINE_LENGTH = 13
WINE_EXCLUDED_CLASS = 2


@dataclass
class Prepared:
    """A modelling frame: ``id, features, label`` plus passthrough columns."""

    df: DataFrame
    feature_names: list[str]
    #: Sorted values of each coded column, where they are few enough to keep.
    dictionary: dict[str, list] | None = None
    #: The raw column that each feature comes from, where indicators stand for text.
    sources: list[str] | None = None

    def split(self, test_share: float, seed: int = 42) -> DataFrame:
        return with_hash_split(self.df, "id", test_share, seed)


# ---------------------------------------------------------------- census


# Columns the modelling jobs read from the census table.
CENSUS_MODEL_COLUMNS = ["record_id", *CENSUS_SURVEY, "income"]


def census_dedup(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record_id, over ``columns`` (the modelling columns by default).

    Re-delivered records are whole copies, so removing repeated rows leaves
    one row per key. ``distinct`` is a hash aggregation that combines copies
    on the map side, so even a key repeated across a large share of the
    table reaches its reducer at most once per map task. Only the named
    columns are read and compared.
    """
    return raw.select(*(columns or CENSUS_MODEL_COLUMNS)).distinct()


def census_clean(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated, trimmed census rows with no NULL among the survey columns and income."""
    cleaned = prep.trim_string_columns(census_dedup(raw, columns))
    return prep.drop_incomplete(cleaned, CENSUS_SURVEY + ["income"]).withColumn(
        "y", prep.label_equals(F.col("income"), CENSUS_POSITIVE, trim=False)
    )


def census_prepared(
    spark: SparkSession,
    folder: str,
    standardize_all: bool = False,
    one_hot: bool = False,
    drop_unknown: bool = False,
    scale_numeric: bool = False,
    extra: tuple[str, ...] = (),
) -> Prepared:
    """Census rows as features.

    Default: the 14 survey columns in source order, text coded 0..k-1 by
    sorted value ('?' is a category). ``standardize_all`` z-scores all 14.
    ``one_hot`` puts the six numeric columns first, then one indicator per
    sorted value of each text column; ``drop_unknown`` first drops rows with
    '?' anywhere and ``scale_numeric`` z-scores the six numeric columns.
    ``extra`` names further columns to keep; ``known`` is true for rows without '?'.
    """
    known = ~F.exists(F.array(*CENSUS_TEXT, "income"), lambda text: text == "?")
    clean = census_clean(read_table(spark, folder, "census_records")).withColumn("known", known)
    if drop_unknown:
        clean = clean.where("known")
    if one_hot:
        if scale_numeric:
            clean = prep.standardize(clean, CENSUS_NUMERIC)
        values = prep.collect_dictionary(prep.ordinal_dictionary(clean, CENSUS_TEXT))
        encoded, names = prep.one_hot_encode(clean.select("record_id", "y", *extra, *CENSUS_NUMERIC, *CENSUS_TEXT), CENSUS_TEXT, values)
        feature_cols = CENSUS_NUMERIC + names
        df = prep.assemble_features(encoded, "record_id", feature_cols, F.col("y"), extra)
        return Prepared(df, feature_cols, values, CENSUS_NUMERIC + [c for c in CENSUS_TEXT for _ in (values or {}).get(c, [])])
    dictionary = prep.collect_dictionary(prep.ordinal_dictionary(clean, CENSUS_TEXT))
    coded = prep.encode_with(clean, dictionary) if dictionary is not None else prep.ordinal_encode(clean, CENSUS_TEXT)
    if standardize_all:
        coded = prep.standardize(coded, CENSUS_SURVEY)
    df = prep.assemble_features(coded, "record_id", CENSUS_SURVEY, F.col("y"), extra)
    return Prepared(df, list(CENSUS_SURVEY), dictionary)


def census_features(clean: DataFrame, dictionary: dict[str, list]) -> DataFrame:
    """Features of cleaned census rows under a fixed text dictionary (as fitted in batch)."""
    coded = prep.encode_with(clean, dictionary)
    return prep.assemble_features(coded, "record_id", CENSUS_SURVEY, F.col("y"))


# ---------------------------------------------------------------- student


def _coded(df: DataFrame, columns: list[str], numeric: bool = False) -> tuple[DataFrame, dict[str, list] | None]:
    """The columns as codes, and their sorted values if these are few enough to keep."""
    dictionary = prep.ordinal_dictionary(df, columns, numeric)
    values = prep.collect_dictionary(dictionary)
    return (prep.ordinal_encode(df, columns, numeric, dictionary) if values is None else prep.encode_with(df, values, numeric)), values


def student_feature_columns(schema: T.StructType, include_target: bool) -> list[str]:
    skip = {"student_id"} if include_target else {"student_id", "target"}
    return [f.name for f in schema.fields if f.name not in skip]


def student_classification(spark: SparkSession, folder: str) -> Prepared:
    """Graduate (1) against dropout (0); other outcomes and rows with a NULL feature dropped."""
    raw = read_table(spark, folder, "student_records")
    feats = student_feature_columns(raw.schema, include_target=False)
    kept = prep.keep_classes(raw, "target", list(STUDENT_CLASSES))
    kept = prep.drop_incomplete(kept, feats)
    coded, values = _coded(kept, STUDENT_TEXT)
    y = prep.label_map(F.col("target"), STUDENT_CLASSES)
    return Prepared(prep.assemble_features(coded, "student_id", feats, y), feats, values)


def student_regression(spark: SparkSession, folder: str, feature: str | None = None) -> Prepared:
    """Admission grade as target; rows without one dropped.

    Features are all other columns but the key, target included; NULL text in
    course, attendance and target reads 'nan' before coding. With
    ``feature`` only that column is used.
    """
    raw = read_table(spark, folder, "student_records")
    kept = prep.drop_missing_target(raw, "admission_grade")
    y = F.col("admission_grade").cast("double")
    if feature is not None:
        return Prepared(prep.assemble_features(kept, "student_id", [feature], y), [feature])
    feats = [c for c in student_feature_columns(raw.schema, include_target=True) if c != "admission_grade"]
    filled = prep.nullable_as_token(kept, STUDENT_TARGET_TEXT)
    coded, values = _coded(filled, STUDENT_TARGET_TEXT)
    return Prepared(prep.assemble_features(coded, "student_id", feats, y), feats, values)


# ---------------------------------------------------------------- heart


def heart_typed(raw: DataFrame) -> DataFrame:
    """ca and thal as DOUBLE, the '?' token read as NULL."""
    return raw.select([
        prep.null_tokens(F.col(c), [HEART_MISSING_TOKEN]).cast("double").alias(c) if c in ("ca", "thal") else F.col(c)
        for c in raw.columns
    ])


def heart_prepared(spark: SparkSession, folder: str, features: list[str] | None = None) -> Prepared:
    """Complete heart exams; y = 1 iff target > 0; cp, slope, thal coded in numeric order. ``features`` names fewer columns."""
    typed = prep.drop_incomplete(heart_typed(read_table(spark, folder, "heart_exams")))
    names = features or HEART_FEATURES
    coded, values = _coded(typed, [c for c in HEART_CODED if c in names], numeric=True)
    y = prep.label_above(F.col("target"), 0)
    return Prepared(prep.assemble_features(coded, "exam_id", names, y), list(names), values)


# ---------------------------------------------------------------- wine


def wine_valid(c: F.Column) -> F.Column:
    """A usable vector: present, exactly 13 long, no NULL or NaN element."""
    return (
        c.isNotNull()
        & (F.size(c) == WINE_LENGTH)
        & ~F.exists(c, lambda x: x.isNull() | F.isnan(x))
    )


def wine_prepared(spark: SparkSession, folder: str, all_classes: bool = False) -> Prepared:
    """Classes 0 and 1 of the wine samples, or all three, usable vectors only."""
    raw = read_table(spark, folder, "wine_samples")
    chosen = raw.where(F.col("label").isin(0, 1, 2)) if all_classes else prep.exclude_class(raw, "label", WINE_EXCLUDED_CLASS)
    kept = chosen.where(wine_valid(F.col("features")))
    df = kept.select(
        F.col("sample_id").alias("id"),
        F.col("features").cast("array<double>").alias("features"),
        F.col("label").cast("int").alias("label"),
    )
    return Prepared(df, [f"x{j}" for j in range(WINE_LENGTH)])
