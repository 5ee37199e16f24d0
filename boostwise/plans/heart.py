"""Jobs over the heart exams: cleaning steps, disease classifiers and model comparison reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.operators import metrics as M
from boostwise.operators import prep
from boostwise.operators.boosting import fit_adaboost, fit_gbm
from boostwise.plans import datasets as D
from boostwise.plans.census import ADA_TREE_ROUND_SCHEMA, GBM_STUMP_ROUND_SCHEMA, GBM_TREE_ROUND_SCHEMA
from boostwise.plans.common import cached_model, rows_frame, setting_key, write_table
from boostwise.plans.compare import aligned_curves, compare_job, paired_predictions
from boostwise.sources.tables import read_table

SEED = 42


def _adaboost_trees_model(spark: SparkSession, folder: str):
    """50 rounds of depth-4 Gini tree AdaBoost, floor rule, ties vote disease; test predictions written."""

    def fit():
        data = D.heart_prepared(spark, folder).split(0.5, SEED)
        model, final = fit_adaboost(data, 50, learner="tree", max_depth=4, alpha_rule="floor",
                                    reweight="margin", vote="majority")
        path = write_table(final.where("is_test").select(F.col("id").alias("exam_id"), "label", "prediction"),
                           spark, "heart_adaboost_trees", "test_predictions")
        return model, path

    return cached_model(spark, setting_key(folder, "heart", "adaboost", "tree", 50, 4, share=0.5), fit)


def adaboost_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round error, learner weight and train/test error of the heart tree AdaBoost."""
    model, _ = _adaboost_trees_model(spark, folder)
    return rows_frame(spark, model.curve, ADA_TREE_ROUND_SCHEMA)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows by true and predicted class for the tree AdaBoost, four cells always."""
    _, path = _adaboost_trees_model(spark, folder)
    return M.confusion_matrix(spark.read.parquet(path), "label", "prediction")


def _gbm_stumps_model(spark: SparkSession, folder: str):
    def fit():
        data = D.heart_prepared(spark, folder).split(0.5, SEED)
        model, final = fit_gbm(data, 10, 0.1, learner="stump")
        path = write_table(
            final.where("is_test").select(F.col("id").alias("exam_id"), F.col("label").cast("int").alias("label"),
                                          "score", "prediction"),
            spark, "heart_gbm_stumps", "test_predictions",
        )
        return model, path

    return cached_model(spark, setting_key(folder, "heart", "gbm", "stump", 10, rate=0.1, share=0.5), fit)


def gbm_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of squared-loss GBM stumps on the disease label."""
    model, _ = _gbm_stumps_model(spark, folder)
    return rows_frame(spark, model.curve, GBM_STUMP_ROUND_SCHEMA)


def prediction_report(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The first k test exams by key with label, GBM stump score and prediction."""
    _, path = _gbm_stumps_model(spark, folder)
    return spark.read.parquet(path).orderBy("exam_id").limit(k)


def gbm_trees(spark: SparkSession, folder: str) -> DataFrame:
    """100 rounds of depth-2 squared-loss GBM, nu 0.05, test share 0.2."""

    def fit():
        data = D.heart_prepared(spark, folder).split(0.2, SEED)
        model, _ = fit_gbm(data, 100, 0.05, learner="tree", max_depth=2)
        return model

    model = cached_model(spark, setting_key(folder, "heart", "gbm", "tree", 100, 2, 0.05, 0.2), fit)
    return rows_frame(spark, model.curve, GBM_TREE_ROUND_SCHEMA)


def _compare_data(spark: SparkSession, folder: str):
    return D.heart_prepared(spark, folder).split(0.5, SEED)


def _compare_key(folder: str) -> tuple:
    return setting_key(folder, "heart", "compare", "tree", 100, 3, 0.1, 0.5)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded AdaBoost against GBM (nu 0.1) on heart disease."""
    return compare_job(spark, _compare_data(spark, folder), "heart_compare_classifiers", gbm_rate=0.1,
                       key=_compare_key(folder))


def compare_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Training error of both compared heart models aligned by round; AdaBoost NULL after it stopped."""
    return aligned_curves(spark, _compare_data(spark, folder), "heart_compare_classifiers", 0.1,
                          _compare_key(folder))


def disagreement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each test exam with both models' predictions and whether they differ."""
    paired = paired_predictions(spark, _compare_data(spark, folder), "heart_compare_classifiers", 0.1,
                                _compare_key(folder))
    return M.disagreement_rows(paired.withColumnRenamed("id", "exam_id"), "exam_id", "label", "ada", "gbm")


def paired_t_test_correctness(spark: SparkSession, folder: str) -> DataFrame:
    """Paired t test on per-row correctness of AdaBoost against GBM."""
    paired = paired_predictions(spark, _compare_data(spark, folder), "heart_compare_classifiers", 0.1,
                                _compare_key(folder))
    flags = paired.select(
        (F.col("ada") == F.col("label")).cast("int").alias("a"),
        (F.col("gbm") == F.col("label")).cast("int").alias("b"),
    )
    res = M.paired_t_test(flags, "a", "b")
    rows = [{"metric": m, "value": res[m]} for m in ("n", "mean_diff", "t", "df", "p")]
    return rows_frame(spark, rows, "metric STRING, value DOUBLE")


# ---------------------------------------------------------------- preparation steps


# Columns of the ingest report; the written table keeps every source column.
INGEST_REPORT_COLUMNS = ["exam_id", "age", "cp", "oldpeak", "slope", "ca", "thal", "target", "disease", "complete"]


def ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed heart table: '?' read as NULL, ca and thal as DOUBLE, disease and completeness flags.

    Writes the clean table to a new folder and returns it read back.
    """
    raw = read_table(spark, folder, "heart_exams")
    typed = D.heart_typed(raw)
    complete = None
    for c in typed.columns:
        term = F.col(c).isNotNull()
        complete = term if complete is None else (complete & term)
    clean = typed.select(
        "*",
        prep.label_above(F.col("target"), 0).alias("disease"),
        complete.alias("complete"),
    )
    path = write_table(clean, spark, "heart_ingest", "clean")
    return spark.read.parquet(path).select(*INGEST_REPORT_COLUMNS)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Exams with no missing value after reading '?' as missing: key, coded columns and target."""
    kept = prep.drop_incomplete(D.heart_typed(read_table(spark, folder, "heart_exams")))
    return kept.select("exam_id", "age", "cp", "slope", "ca", "thal", "target")


def label_above(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis grade to a 0/1 disease label (grade above 0)."""
    raw = read_table(spark, folder, "heart_exams")
    return raw.select("exam_id", "target", prep.label_above(F.col("target"), 0).alias("label"))


def signed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Disease label y and its -1/+1 recoding."""
    raw = read_table(spark, folder, "heart_exams")
    y = prep.label_above(F.col("target"), 0)
    return raw.select("exam_id", y.alias("y"), prep.signed_labels(y).alias("signed"))


def ordinal_encode_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """cp, slope and thal coded 0..k-1 in numeric order over exams with known ca and thal."""
    typed = D.heart_typed(read_table(spark, folder, "heart_exams"))
    kept = typed.where(F.col("ca").isNotNull() & F.col("thal").isNotNull())
    coded = prep.ordinal_encode(kept, D.HEART_CODED, numeric=True, suffix="_code")
    return coded.select("exam_id", "cp_code", "slope_code", "thal_code")


def split_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's distinct prepared values: the thresholds a stump may use."""
    data = D.heart_prepared(spark, folder).df
    return data.select(F.posexplode("features").alias("feature", "threshold")).select(
        F.col("feature").cast("int"), "threshold"
    ).distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TYPED_CTE = """
WITH typed AS (
  SELECT exam_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope,
         CASE WHEN trim(ca) = '?' THEN NULL ELSE CAST(ca AS DOUBLE) END AS ca,
         CASE WHEN trim(thal) = '?' THEN NULL ELSE CAST(thal AS DOUBLE) END AS thal,
         target
  FROM heart_exams
)
"""

DISEASE_LABEL_SQL = """
SELECT exam_id, target, CASE WHEN target > 0 THEN 1 ELSE 0 END AS label FROM heart_exams
"""

SIGNED_DISEASE_SQL = """
SELECT exam_id, CASE WHEN target > 0 THEN 1 ELSE 0 END AS y, CASE WHEN target > 0 THEN 1 ELSE -1 END AS signed
FROM heart_exams
"""

COMPLETE_EXAMS_SQL = _TYPED_CTE + """
SELECT exam_id, age, cp, slope, ca, thal, target FROM typed
WHERE age IS NOT NULL AND sex IS NOT NULL AND cp IS NOT NULL AND trestbps IS NOT NULL AND chol IS NOT NULL
  AND fbs IS NOT NULL AND restecg IS NOT NULL AND thalach IS NOT NULL AND exang IS NOT NULL
  AND oldpeak IS NOT NULL AND slope IS NOT NULL AND ca IS NOT NULL AND thal IS NOT NULL AND target IS NOT NULL
  AND NOT isnan(age) AND NOT isnan(oldpeak) AND NOT isnan(ca) AND NOT isnan(thal)
"""

TYPED_EXAMS_SQL = _TYPED_CTE + """
SELECT exam_id, age, cp, oldpeak, slope, ca, thal, target,
       CASE WHEN target > 0 THEN 1 ELSE 0 END AS disease,
       (age IS NOT NULL AND sex IS NOT NULL AND cp IS NOT NULL AND trestbps IS NOT NULL AND chol IS NOT NULL
        AND fbs IS NOT NULL AND restecg IS NOT NULL AND thalach IS NOT NULL AND exang IS NOT NULL
        AND oldpeak IS NOT NULL AND slope IS NOT NULL AND ca IS NOT NULL AND thal IS NOT NULL
        AND target IS NOT NULL) AS complete
FROM typed
"""

NUMERIC_CATEGORY_CODES_SQL = _TYPED_CTE + """
, kept AS (SELECT * FROM typed WHERE ca IS NOT NULL AND thal IS NOT NULL)
SELECT exam_id,
       CAST(dense_rank() OVER (ORDER BY cp) - 1 AS INTEGER) AS cp_code,
       CAST(dense_rank() OVER (ORDER BY slope) - 1 AS INTEGER) AS slope_code,
       CAST(dense_rank() OVER (ORDER BY thal) - 1 AS INTEGER) AS thal_code
FROM kept
"""

CANDIDATE_THRESHOLDS_SQL = _TYPED_CTE + """
, kept AS (
  SELECT * FROM typed
  WHERE age IS NOT NULL AND sex IS NOT NULL AND cp IS NOT NULL AND trestbps IS NOT NULL AND chol IS NOT NULL
    AND fbs IS NOT NULL AND restecg IS NOT NULL AND thalach IS NOT NULL AND exang IS NOT NULL
    AND oldpeak IS NOT NULL AND slope IS NOT NULL AND ca IS NOT NULL AND thal IS NOT NULL AND target IS NOT NULL
), coded AS (
  SELECT age, sex, CAST(dense_rank() OVER (ORDER BY cp) - 1 AS DOUBLE) AS cp, trestbps, chol, fbs, restecg,
         thalach, exang, oldpeak, CAST(dense_rank() OVER (ORDER BY slope) - 1 AS DOUBLE) AS slope, ca,
         CAST(dense_rank() OVER (ORDER BY thal) - 1 AS DOUBLE) AS thal
  FROM kept
)
SELECT DISTINCT feature, threshold FROM (
  SELECT 0 AS feature, age AS threshold FROM coded UNION ALL SELECT 1, sex FROM coded
  UNION ALL SELECT 2, cp FROM coded UNION ALL SELECT 3, trestbps FROM coded
  UNION ALL SELECT 4, chol FROM coded UNION ALL SELECT 5, fbs FROM coded
  UNION ALL SELECT 6, restecg FROM coded UNION ALL SELECT 7, thalach FROM coded
  UNION ALL SELECT 8, exang FROM coded UNION ALL SELECT 9, oldpeak FROM coded
  UNION ALL SELECT 10, slope FROM coded UNION ALL SELECT 11, ca FROM coded
  UNION ALL SELECT 12, thal FROM coded
)
"""
