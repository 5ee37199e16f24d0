"""Jobs over the wine sample vectors: validation, flattening and two-class ensembles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.operators import prep
from boostwise.operators import search as S
from boostwise.operators.boosting import fit_adaboost, fit_gbm
from boostwise.plans import datasets as D
from boostwise.plans.census import ADA_ROUND_SCHEMA, ADA_TREE_ROUND_SCHEMA, GBM_STUMP_ROUND_SCHEMA, GBM_TREE_ROUND_SCHEMA
from boostwise.plans.common import cached_model, rows_frame, setting_key, write_table
from boostwise.sources.tables import read_table
from boostwise.sources.vectors import vector_table_scan

SEED = 42


def adaboost_m1(spark: SparkSession, folder: str) -> DataFrame:
    """AdaBoost.M1 on one-below stumps for three rounds over all usable samples, no split."""
    data = D.wine_prepared(spark, folder).df.withColumn("is_test", F.lit(False))
    model, _ = fit_adaboost(data, 3, learner="stump", stump_kind=S.STUMP_ONE_BELOW,
                                alpha_rule="full", reweight="misses", vote="sign")
    return rows_frame(spark, model.curve,
                      "round INT, feature INT, threshold DOUBLE, polarity INT, error DOUBLE, alpha DOUBLE, train_error DOUBLE")


def adaboost_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of discrete AdaBoost on complement stumps with smoothed learner weights."""

    def fit():
        data = D.wine_prepared(spark, folder).split(0.5, SEED)
        model, _ = fit_adaboost(data, 10, learner="stump", stump_kind=S.STUMP_COMPLEMENT,
                                    alpha_rule="smoothed", reweight="margin", vote="sign")
        return model

    model = cached_model(spark, setting_key(folder, "wine", "adaboost", "stump", 10, share=0.5), fit)
    return rows_frame(spark, model.curve, ADA_ROUND_SCHEMA)


def adaboost_trees(spark: SparkSession, folder: str) -> DataFrame:
    """50 rounds of depth-2 Gini tree AdaBoost, clip rule, sign vote."""

    def fit():
        data = D.wine_prepared(spark, folder).split(0.5, SEED)
        model, _ = fit_adaboost(data, 50, learner="tree", max_depth=2, alpha_rule="clip",
                                    reweight="margin", vote="sign")
        return model

    model = cached_model(spark, setting_key(folder, "wine", "adaboost", "tree", 50, 2, share=0.5), fit)
    return rows_frame(spark, model.curve, ADA_TREE_ROUND_SCHEMA)


def gbm_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of squared-loss GBM stumps, nu 0.1, class 1 iff score >= 0.5."""

    def fit():
        data = D.wine_prepared(spark, folder).split(0.5, SEED)
        model, _ = fit_gbm(data, 10, 0.1, learner="stump")
        return model

    model = cached_model(spark, setting_key(folder, "wine", "gbm", "stump", 10, rate=0.1, share=0.5), fit)
    return rows_frame(spark, model.curve, GBM_STUMP_ROUND_SCHEMA)


def gbm_trees(spark: SparkSession, folder: str) -> DataFrame:
    """50 rounds of squared-loss GBM with depth-1 trees, nu 0.1."""

    def fit():
        data = D.wine_prepared(spark, folder).split(0.5, SEED)
        model, _ = fit_gbm(data, 50, 0.1, learner="tree", max_depth=1)
        return model

    model = cached_model(spark, setting_key(folder, "wine", "gbm", "tree", 50, 1, 0.1, 0.5), fit)
    return rows_frame(spark, model.curve, GBM_TREE_ROUND_SCHEMA)


def exclude_class(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of every class but 2; vectors pass through unchanged."""
    raw = read_table(spark, folder, "wine_samples")
    return prep.exclude_class(raw, "label", D.WINE_EXCLUDED_CLASS).select("sample_id", "features", "label")


def vector_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sample and feature position, for vectors of exactly 13 elements."""
    raw = read_table(spark, folder, "wine_samples")
    return vector_table_scan(raw, "sample_id", "features", "label", length=D.WINE_LENGTH)


def ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate vectors; malformed ones are quarantined with a reason, valid ones written clean."""
    raw = read_table(spark, folder, "wine_samples")
    f = F.col("features")
    reason = (
        F.when(f.isNull(), F.lit("null"))
        .when(F.size(f) != D.WINE_LENGTH, F.lit("length"))
        .when(F.exists(f, lambda x: x.isNull() | F.isnan(x)), F.lit("nan"))
    )
    checked = raw.select("sample_id", "features", "label", reason.alias("reason"))
    write_table(checked.where(F.col("reason").isNotNull()), spark, "wine_ingest", "quarantine")
    path = write_table(checked.where(F.col("reason").isNull()).drop("reason"), spark, "wine_ingest", "clean")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

KEPT_CLASSES_SQL = """
SELECT sample_id, features, label FROM wine_samples WHERE label <> 2
"""

FLAT_VECTORS_SQL = """
SELECT sample_id AS row_id, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS feature,
       unnest(features) AS value, label
FROM wine_samples WHERE features IS NOT NULL AND len(features) = 13
"""

VALID_VECTORS_SQL = """
SELECT sample_id, features, label FROM wine_samples
WHERE features IS NOT NULL AND len(features) = 13
  AND len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0
"""
