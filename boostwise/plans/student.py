"""Jobs over the student records: graduate-versus-dropout classifiers and
admission-grade regressors, with their preparation steps and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.operators import metrics as M
from boostwise.operators import prep
from boostwise.operators import search as S
from boostwise.operators.boosting import (
    BASE_COLUMNS,
    GBMModel,
    GBMPlan,
    Outputs,
    RegressorPlan,
    add_scores,
    fit_adaboost,
    fit_adaboost_regressor,
    fit_gbm,
    fit_models,
    load_gbm,
    weighted_median,
)
from boostwise.operators.learners import fit_regression_stump, grow_tree
from boostwise.plans import datasets as D
from boostwise.plans.census import (
    ADA_ROUND_SCHEMA,
    ADA_TREE_ROUND_SCHEMA,
    GBM_STUMP_ROUND_SCHEMA,
    GBM_TREE_ROUND_SCHEMA,
    TREE_SCHEMA,
)
from boostwise.plans.common import cached_model, rows_frame, setting_key, write_table
from boostwise.plans.compare import aligned_curves, compare_job
from boostwise.runtime import output_path, run_tag
from boostwise.sources.tables import read_table

SEED = 42
REGRESSOR_ROUNDS = 100
REGRESSOR_DEPTH = 3
REGRESSOR_RATE = 0.1


# ---------------------------------------------------------------- classifiers


def stump_model(spark: SparkSession, folder: str):
    """100 rounds of stump AdaBoost (zero-below stumps, floor rule, majority vote), test share 0.5."""

    def fit():
        data = D.student_classification(spark, folder).split(0.5, SEED)
        return fit_adaboost(data, 100, learner="stump", stump_kind=S.STUMP_ZERO_BELOW,
                            alpha_rule="floor", reweight="margin", vote="majority")[0]

    return cached_model(spark, setting_key(folder, "student", "adaboost", "stump", 100, share=0.5), fit)


def adaboost_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """100 rounds of stump AdaBoost on graduate versus dropout; writes the model."""
    rounds = rows_frame(spark, stump_model(spark, folder).curve, ADA_ROUND_SCHEMA)
    write_table(rounds, spark, "student_adaboost_stumps", "model")
    return rounds


def adaboost_trees(spark: SparkSession, folder: str) -> DataFrame:
    """100 rounds of depth-3 Gini tree AdaBoost, clip rule, sign vote."""

    def fit():
        data = D.student_classification(spark, folder).split(0.5, SEED)
        model, _ = fit_adaboost(data, 100, learner="tree", max_depth=3, alpha_rule="clip",
                                    reweight="margin", vote="sign")
        return model

    model = cached_model(spark, setting_key(folder, "student", "adaboost", "tree", 100, 3, share=0.5), fit)
    return rows_frame(spark, model.curve, ADA_TREE_ROUND_SCHEMA)


def gbm_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """100 rounds of squared-loss GBM stumps, nu 0.1, class 1 iff score >= 0.5; writes the model."""

    def fit():
        data = D.student_classification(spark, folder).split(0.5, SEED)
        model, _ = fit_gbm(data, 100, 0.1, learner="stump")
        return model

    model = cached_model(spark, setting_key(folder, "student", "gbm", "stump", 100, rate=0.1, share=0.5), fit)
    rounds = rows_frame(spark, model.curve, GBM_STUMP_ROUND_SCHEMA)
    write_table(rounds, spark, "student_gbm_stumps", "model")
    return rounds


def gbm_trees(spark: SparkSession, folder: str) -> DataFrame:
    """50 rounds of squared-loss GBM with depth-1 trees, nu 0.1, test share 0.3."""

    def fit():
        data = D.student_classification(spark, folder).split(0.3, SEED)
        model, _ = fit_gbm(data, 50, 0.1, learner="tree", max_depth=1)
        return model

    model = cached_model(spark, setting_key(folder, "student", "gbm", "tree", 50, 1, 0.1, 0.3), fit)
    return rows_frame(spark, model.curve, GBM_TREE_ROUND_SCHEMA)


def _compare_key(folder: str) -> tuple:
    return setting_key(folder, "student", "compare", "tree", 100, 3, 0.4, 0.2)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded AdaBoost against GBM (nu 0.4) on graduate versus dropout, test share 0.2."""
    data = D.student_classification(spark, folder).split(0.2, SEED)
    return compare_job(spark, data, "student_compare_classifiers", gbm_rate=0.4, key=_compare_key(folder))


def compare_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Training error of both compared models aligned by round."""
    data = D.student_classification(spark, folder).split(0.2, SEED)
    return aligned_curves(spark, data, "student_compare_classifiers", gbm_rate=0.4, key=_compare_key(folder))


# ---------------------------------------------------------------- regressors


def _regression_split(spark: SparkSession, folder: str, share: float):
    return D.student_regression(spark, folder).split(share, SEED)


def gbm_tree_regressor_model(spark: SparkSession, folder: str) -> tuple[GBMModel, str]:
    """GBM regressor (100 depth-3 rounds, nu 0.1, test share 0.2); its test scores are written once."""

    def fit():
        data = _regression_split(spark, folder, 0.2)
        model, final = fit_gbm(data, REGRESSOR_ROUNDS, REGRESSOR_RATE, learner="tree",
                               max_depth=REGRESSOR_DEPTH, class_threshold=None)
        path = write_table(final.where("is_test").select(F.col("id").alias("student_id"), "label", "score"),
                           spark, "student_gbm_tree_regressor", "test_scores")
        return model, path

    return cached_model(spark, ("student_gbm_tree_regressor", folder), fit)


def gbm_tree_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test MSE after each of 100 GBM rounds on admission grade; writes the model."""
    model, _ = gbm_tree_regressor_model(spark, folder)
    rounds = rows_frame(spark, model.curve, "round INT, train_mse DOUBLE, test_mse DOUBLE")
    settings = {"base": model.base, "learning_rate": model.learning_rate}
    trees = [dict(row, round=i + 1, **settings) for i, t in enumerate(model.learners) for row in t.rows()]
    schema = "round INT, node BIGINT, feature INT, threshold DOUBLE, value DOUBLE, base DOUBLE, learning_rate DOUBLE"
    write_table(rows_frame(spark, trees, schema), spark, "student_gbm_tree_regressor", "model")
    return rounds


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test MSE, RMSE and R squared of the admission-grade GBM regressor."""
    _, path = gbm_tree_regressor_model(spark, folder)
    return M.regression_report(spark.read.parquet(path), "label", "score")


def gbm_resume(spark: SparkSession, folder: str, stop_after: int = 40) -> DataFrame:
    """The GBM regressor trained in two stages that end with the same model as one run.

    Every round's trees and curve point are saved to a model store as the
    round ends. The first stage stops after ``stop_after`` rounds; the second
    starts from what the store holds, rebuilds each row's score with one
    projection through the saved trees, and continues to the full round count.
    """
    data = _regression_split(spark, folder, 0.2)
    store = output_path(spark, "student_gbm_resume", run_tag(), "model_rounds")
    _, first_state = fit_gbm(data, stop_after, REGRESSOR_RATE, learner="tree", max_depth=REGRESSOR_DEPTH,
                             class_threshold=None, store=store)
    saved = load_gbm(spark, store)
    model, _ = fit_gbm(data, REGRESSOR_ROUNDS, REGRESSOR_RATE, learner="tree", max_depth=REGRESSOR_DEPTH,
                           class_threshold=None, resume=saved, store=store)
    return rows_frame(spark, model.curve, "round INT, train_mse DOUBLE, test_mse DOUBLE")


def regressor_plans(update: str, rounds: int = REGRESSOR_ROUNDS, depth: int = REGRESSOR_DEPTH, rate: float = REGRESSOR_RATE, **rows) -> list:
    """The two compared regressors: gradient boosting and AdaBoost with the given weight update."""
    return [GBMPlan(rounds, rate, max_depth=depth, class_threshold=None, **rows), RegressorPlan(rounds, depth, update=update, **rows)]


def regressor_pair(spark: SparkSession, folder: str, update: str) -> dict:
    """Both regressors of a comparison and where their test predictions are; the R2 rule holds out half of the rows, the other a fifth."""
    share, job = (0.5, "student_compare_regressors_r2") if update == "r2" else (0.2, "student_compare_regressors")

    def fit():
        data = _regression_split(spark, folder, share)
        gbm, ada = fit_models(data, regressor_plans(update))
        voted = ada.on_batches()
        test = add_scores(data.where("is_test").select(*BASE_COLUMNS), {
            "gbm": gbm.on_batches().score, "ada": voted.predict, **({"outputs": Outputs(voted.forest)} if update == "r2" else {})})
        path = write_table(test.drop("features", "is_test"), spark, job, "test_predictions")
        curves = [{"model": "gbm", "round": r["round"], "train_mse": r["train_mse"]} for r in gbm.curve]
        curves += [{"model": f"ada_{update}", "round": r["round"], "train_mse": r["train_mse"]} for r in ada.curve]
        write_table(rows_frame(spark, curves, "model STRING, round INT, train_mse DOUBLE"), spark, job, "training_curves")
        return {"predictions": path, "gbm": gbm, "ada": ada}

    family = "compare_regressors" if update == "exp" else "compare_regressors_r2"
    key = setting_key(folder, "student", family, "tree", REGRESSOR_ROUNDS, REGRESSOR_DEPTH, REGRESSOR_RATE, share)
    return cached_model(spark, key, fit)


def _regressor_report(spark: SparkSession, path: str, ada_name: str) -> DataFrame:
    test = spark.read.parquet(path)
    gbm = M.regression_report(test, "label", "gbm").where(F.col("metric") != "mse").select(
        F.lit("gbm").alias("model"), "metric", "value")
    ada = M.regression_report(test, "label", "ada").where(F.col("metric") != "mse").select(
        F.lit(ada_name).alias("model"), "metric", "value")
    return gbm.unionByName(ada)


def compare_regressors(spark: SparkSession, folder: str) -> DataFrame:
    """GBM against the exponential-reweighting AdaBoost regressor: test RMSE and R squared."""
    pair = regressor_pair(spark, folder, "exp")
    return _regressor_report(spark, pair["predictions"], "ada_exp")


def compare_regressors_r2(spark: SparkSession, folder: str) -> DataFrame:
    """GBM against the weighted-mean AdaBoost.R2 regressor: test RMSE and R squared."""
    pair = regressor_pair(spark, folder, "r2")
    return _regressor_report(spark, pair["predictions"], "ada_r2")


def weighted_median_score(spark: SparkSession, folder: str) -> DataFrame:
    """The AdaBoost.R2 trees combined by weighted median beside their weighted mean."""
    pair = regressor_pair(spark, folder, "r2")
    weights = pair["ada"].weights
    test = spark.read.parquet(pair["predictions"])
    return test.select(
        F.col("id").alias("student_id"),
        weighted_median(F.col("outputs"), weights).alias("weighted_median"),
        F.col("ada").alias("weighted_mean"),
    )


def adaboost_r2_resampled(spark: SparkSession, folder: str) -> DataFrame:
    """Classic AdaBoost.R2 (weighted bootstrap, weighted median) on admission grade, test share 0.2.

    Reports test RMSE and R squared and the number of rounds kept, as a
    yardstick beside the other regressors.
    """
    data = _regression_split(spark, folder, 0.2)
    model, final = fit_adaboost_regressor(data, REGRESSOR_ROUNDS, REGRESSOR_DEPTH, update="r2_resampled",
                                          resample_seed=SEED)
    test = final.where("is_test").select("label", "prediction")
    report = M.regression_report(test, "label", "prediction").collect()
    rows = [{"model": "ada_r2_resampled", "metric": r["metric"], "value": r["value"]} for r in report]
    rows.append({"model": "ada_r2_resampled", "metric": "rounds", "value": float(len(model.learners))})
    return rows_frame(spark, rows, "model STRING, metric STRING, value DOUBLE")


def gbm_stump_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of single-feature GBM stumps (previous qualification grade), nu 0.5, no split."""
    data = D.student_regression(spark, folder, feature="previous_qualification_grade").df.withColumn(
        "is_test", F.lit(False))
    model, _ = fit_gbm(data, 10, 0.5, learner="stump", class_threshold=None)
    return rows_frame(spark, model.curve,
                      "round INT, threshold DOUBLE, left_value DOUBLE, right_value DOUBLE, train_mse DOUBLE")


# ---------------------------------------------------------------- single learners and steps


def regression_stump_single(spark: SparkSession, folder: str) -> DataFrame:
    """One least-squares stump of admission grade on the previous qualification grade."""
    data = D.student_regression(spark, folder, feature="previous_qualification_grade").df
    st = fit_regression_stump(data, F.col("label").cast("double"))
    row = st.as_row()
    row["feature"] = 0 if st.feature is not None else None
    return rows_frame(spark, [row], "feature INT, threshold DOUBLE, left_value DOUBLE, right_value DOUBLE")


def regression_stump(spark: SparkSession, folder: str) -> DataFrame:
    """One least-squares stump of admission grade over all student features."""
    data = D.student_regression(spark, folder).df
    st = fit_regression_stump(data, F.col("label").cast("double"))
    return rows_frame(spark, [st.as_row()], "feature INT, threshold DOUBLE, left_value DOUBLE, right_value DOUBLE")


def _full_tree(spark: SparkSession, folder: str):
    def fit():
        data = D.student_regression(spark, folder).df
        mean = data.agg(F.avg("label")).collect()[0][0]
        tree = grow_tree(data, S.SSE_TREE, 3, F.col("label").cast("double") - F.lit(mean),
                         target_offset=mean)
        return tree

    return cached_model(spark, ("student_regression_tree", folder), fit)


def regression_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-3 squared-error tree of admission grade on all prepared rows."""
    return rows_frame(spark, _full_tree(spark, folder).rows(), TREE_SCHEMA)


def linear_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Linear loss L = |y - h| / max |y - h| of the regression tree, and the uniform-weight error."""
    tree = _full_tree(spark, folder)
    data = D.student_regression(spark, folder).df
    err = data.select(F.col("id").alias("student_id"), F.abs(F.col("label") - tree.to_column()).alias("err"))
    r = err.agg(F.max("err").alias("mx")).collect()[0]
    mx = r["mx"] if r["mx"] else 1e-10
    loss = err.select("student_id", (F.col("err") / F.lit(mx)).alias("loss"))
    e = loss.agg(F.avg("loss")).collect()[0][0]
    return loss.select("student_id", "loss", F.lit(e).alias("error"))


def reweight_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Both AdaBoost regression weight updates from the tree's linear loss, reported as N*w."""
    import math

    loss = linear_loss(spark, folder)
    e = loss.select("error").first()[0]
    e = min(max(e, 1e-10), 1 - 1e-10)
    alpha = 0.5 * math.log((1 - e) / e)
    beta = e / (1 - e)
    w = loss.select(
        "student_id",
        F.exp(F.lit(alpha) * F.col("loss")).alias("w_exp"),
        F.pow(F.lit(beta), F.lit(1.0) - F.col("loss")).alias("w_r2"),
    )
    r = w.agg(F.sum("w_exp").alias("se"), F.sum("w_r2").alias("sr"), F.count(F.lit(1)).alias("n")).collect()[0]
    n = float(r["n"])
    return w.select(
        "student_id",
        (F.col("w_exp") * F.lit(n / r["se"])).alias("n_w_exp"),
        (F.col("w_r2") * F.lit(n / r["sr"]) if r["sr"] else F.lit(1.0)).alias("n_w_r2"),
    )


def mean_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Constant starting model at mean admission grade and each student's residual."""
    rows = prep.drop_missing_target(read_table(spark, folder, "student_records"), "admission_grade")
    base = rows.agg(F.avg("admission_grade")).collect()[0][0]
    return rows.select("student_id", F.lit(base).alias("base"), (F.col("admission_grade") - F.lit(base)).alias("residual"))


def shrinkage_update(spark: SparkSession, folder: str) -> DataFrame:
    """One boosting step F1 = mean + 0.1 h with the full-feature stump fitted to the residuals."""
    data = D.student_regression(spark, folder).df
    base = data.agg(F.avg("label")).collect()[0][0]
    st = fit_regression_stump(data, F.col("label") - F.lit(base))
    score = F.lit(base) + F.lit(0.1) * st.to_column()
    return data.select(F.col("id").alias("student_id"), score.alias("score"), (F.col("label") - score).alias("residual"))


def drop_missing_target(spark: SparkSession, folder: str) -> DataFrame:
    """Student records with an admission grade (NULL and NaN count as missing).

    Every column is kept by the filter; the report shows the key, the grade
    and the two nullable text columns.
    """
    kept = prep.drop_missing_target(read_table(spark, folder, "student_records"), "admission_grade")
    return kept.select("student_id", "admission_grade", "attendance", "target")


def keep_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose outcome is exactly 'Dropout' or 'Graduate'."""
    raw = read_table(spark, folder, "student_records")
    return prep.keep_classes(raw, "target", list(D.STUDENT_CLASSES)).select("student_id", "target")


def label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome text recoded through {'Dropout': 0, 'Graduate': 1}; anything else is NULL."""
    raw = read_table(spark, folder, "student_records")
    return raw.select("student_id", "target", prep.label_map(F.col("target"), D.STUDENT_CLASSES).cast("int").alias("label"))


def ordinal_encode_nullable(spark: SparkSession, folder: str) -> DataFrame:
    """course, attendance and target coded 0..k-1 with NULL read as the category 'nan'."""
    raw = read_table(spark, folder, "student_records")
    filled = prep.nullable_as_token(raw, D.STUDENT_TARGET_TEXT)
    coded = prep.ordinal_encode(filled, D.STUDENT_TARGET_TEXT, suffix="_code")
    return coded.select("student_id", "course_code", "attendance_code", "target_code")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LISTED_CLASSES_SQL = """
SELECT student_id, target FROM student_records WHERE target IN ('Dropout', 'Graduate')
"""

OUTCOME_CODE_SQL = """
SELECT student_id, target,
       CAST(CASE target WHEN 'Dropout' THEN 0 WHEN 'Graduate' THEN 1 END AS INTEGER) AS label
FROM student_records
"""

GRADED_STUDENTS_SQL = """
SELECT student_id, admission_grade, attendance, target FROM student_records
WHERE admission_grade IS NOT NULL AND NOT isnan(admission_grade)
"""

MEAN_RESIDUAL_SQL = """
WITH g AS (SELECT student_id, admission_grade AS y FROM student_records
           WHERE admission_grade IS NOT NULL AND NOT isnan(admission_grade))
SELECT student_id, avg(y) OVER () AS base, y - avg(y) OVER () AS residual FROM g
"""

NULLABLE_TEXT_CODES_SQL = """
WITH f AS (SELECT student_id, coalesce(course, 'nan') AS course, coalesce(attendance, 'nan') AS attendance,
                  coalesce(target, 'nan') AS target FROM student_records)
SELECT student_id,
       CAST(dense_rank() OVER (ORDER BY course) - 1 AS INTEGER) AS course_code,
       CAST(dense_rank() OVER (ORDER BY attendance) - 1 AS INTEGER) AS attendance_code,
       CAST(dense_rank() OVER (ORDER BY target) - 1 AS INTEGER) AS target_code
FROM f
"""

CANONICAL_OUTCOME_SQL = """
SELECT student_id, course, attendance, admission_grade, age_at_enrollment, units_1st_approved, units_2nd_approved,
       CASE lower(trim(target)) WHEN 'dropout' THEN 'Dropout' WHEN 'graduate' THEN 'Graduate' ELSE 'Enrolled' END AS target
FROM student_records
WHERE lower(trim(target)) IN ('dropout', 'graduate', 'enrolled')
"""

# Least-squares stump of admission grade on the previous qualification grade:
# every observed value t with a non-empty left side (x < t), side means as leaves,
# ties to the lowest t; no split at all gives both leaves the mean.
SINGLE_FEATURE_STUMP_SQL = """
WITH g AS (SELECT previous_qualification_grade AS x, admission_grade AS y FROM student_records
           WHERE admission_grade IS NOT NULL AND NOT isnan(admission_grade)),
stats AS (SELECT x, count(*) AS n, sum(y) AS s, sum(y * y) AS q FROM g GROUP BY x),
pref AS (
  SELECT x,
    coalesce(sum(n) OVER (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_l,
    coalesce(sum(s) OVER (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s_l,
    sum(n) OVER () AS n_t, sum(s) OVER () AS s_t, sum(q) OVER () AS q_t
  FROM stats),
cand AS (
  SELECT x AS threshold, s_l / n_l AS left_value, (s_t - s_l) / (n_t - n_l) AS right_value,
    1 - (n_l * (n_t - n_l) / n_t) * pow(s_l / n_l - (s_t - s_l) / (n_t - n_l), 2) / (q_t - s_t * s_t / n_t) AS crit
  FROM pref WHERE n_l > 0),
best AS (SELECT threshold, left_value, right_value FROM cand ORDER BY round(greatest(crit, 0), 10), threshold LIMIT 1)
SELECT CAST(0 AS INTEGER) AS feature, threshold, left_value, right_value FROM best
UNION ALL
SELECT CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE), avg(y), avg(y) FROM g WHERE NOT EXISTS (SELECT 1 FROM best)
HAVING count(*) > 0
"""
