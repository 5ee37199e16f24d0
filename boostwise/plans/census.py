"""Jobs over the census survey table: preparation steps, learners, ensembles and reports.

Every job takes the folder that holds the tables and returns a DataFrame.
Shared models (the ten-round stump AdaBoost, the standardised GBM stumps, the
guarded-AdaBoost/GBM comparison) are fitted once per session and reused by
the reports built on them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.functions.alpha import ALPHA_RULES, alpha_for
from boostwise.operators import metrics as M
from boostwise.operators import prep
from boostwise.operators import search as S
from boostwise.operators.boosting import fit_adaboost, fit_gbm, vote_prediction
from boostwise.operators.learners import fit_class_stump, grow_tree
from boostwise.operators.splits import with_exact_split, with_hash_split
from boostwise.plans import datasets as D
from boostwise.plans.common import cached_model, rows_frame, setting_key, write_table
from boostwise.sources.tables import read_table

SEED = 42

ADA_ROUND_SCHEMA = (
    "round INT, feature INT, threshold DOUBLE, polarity INT, error DOUBLE, alpha DOUBLE, "
    "train_error DOUBLE, test_error DOUBLE"
)
ADA_TREE_ROUND_SCHEMA = "round INT, error DOUBLE, alpha DOUBLE, train_error DOUBLE, test_error DOUBLE"
GBM_STUMP_ROUND_SCHEMA = (
    "round INT, feature INT, threshold DOUBLE, left_value DOUBLE, right_value DOUBLE, "
    "train_mse DOUBLE, train_error DOUBLE, test_error DOUBLE"
)
GBM_TREE_ROUND_SCHEMA = "round INT, train_mse DOUBLE, train_error DOUBLE, test_error DOUBLE"
TREE_SCHEMA = "node BIGINT, feature INT, threshold DOUBLE, value DOUBLE"
STUMP_SCHEMA = "feature INT, threshold DOUBLE, polarity INT, error DOUBLE"
METRIC_SCHEMA = "metric STRING, value DOUBLE"


# ---------------------------------------------------------------- shared models


def stump_adaboost(spark: SparkSession, folder: str):
    """Ten rounds of stump AdaBoost (zero-below stumps, floor rule, majority vote), test share 0.5.

    Fitted once per session: the per-round model and the test predictions
    beside their labels are written when it is fitted, and every report on
    this model reuses the fit.
    """

    def fit():
        data = D.census_prepared(spark, folder).split(0.5, SEED)
        model, final = fit_adaboost(
            data, 10, learner="stump", stump_kind=S.STUMP_ZERO_BELOW,
            alpha_rule="floor", reweight="margin", vote="majority",
        )
        write_table(rows_frame(spark, model.curve, ADA_ROUND_SCHEMA), spark, "census_adaboost_stumps", "model")
        model.predictions_path = write_table(
            final.where("is_test").select(F.col("id").alias("record_id"), "label", "prediction"),
            spark, "census_adaboost_stumps", "test_predictions",
        )
        return model

    return cached_model(spark, setting_key(folder, "census", "adaboost", "stump", 10, share=0.5), fit)


def gbm_stumps(spark: SparkSession, folder: str):
    """50 rounds of squared-loss GBM stumps on z-scored features, test share 0.3."""

    def fit():
        data = D.census_prepared(spark, folder, standardize_all=True).split(0.3, SEED)
        model, _ = fit_gbm(data, 50, 0.1, learner="stump")
        return model

    return cached_model(spark, setting_key(folder, "census", "gbm", "stump", 50, rate=0.1, share=0.3), fit)


def zero_below_stump(spark: SparkSession, folder: str):
    """The best zero-below stump on uniform weights over all prepared rows."""

    def fit():
        data = D.census_prepared(spark, folder).df
        return fit_class_stump(data, S.STUMP_ZERO_BELOW, F.col("label").cast("double"))

    return cached_model(spark, ("census_zero_below_stump", folder), fit)


# ---------------------------------------------------------------- ensembles


def adaboost_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of stump AdaBoost with per-round curve; writes the model and test predictions."""
    return rows_frame(spark, stump_adaboost(spark, folder).curve, ADA_ROUND_SCHEMA)


def adaboost_trees_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """100 rounds of depth-3 tree AdaBoost on z-scored features, clip rule, unsigned any-vote."""

    def fit():
        data = D.census_prepared(spark, folder, standardize_all=True).split(0.3, SEED)
        model, _ = fit_adaboost(data, 100, learner="tree", max_depth=3, alpha_rule="clip",
                                    reweight="margin", vote="any")
        return model

    model = cached_model(spark, setting_key(folder, "census", "adaboost", "tree", 100, 3, share=0.3), fit)
    return rows_frame(spark, model.curve, ADA_TREE_ROUND_SCHEMA)


def adaboost_onehot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with unknown categories dropped, one-hot text, scaled numbers; 50 guarded depth-1 rounds."""

    def fit():
        data = D.census_prepared(spark, folder, one_hot=True, drop_unknown=True, scale_numeric=True).split(0.3, SEED)
        model, _ = fit_adaboost(data, 50, learner="tree", max_depth=1, alpha_rule="guarded",
                                    reweight="margin", vote="sign")
        return model

    model = cached_model(spark, setting_key(folder, "census", "adaboost_onehot", "tree", 50, 1, share=0.3), fit)
    return rows_frame(spark, model.curve, ADA_TREE_ROUND_SCHEMA)


def gbm_stumps_job(spark: SparkSession, folder: str) -> DataFrame:
    """50 rounds of GBM stumps on z-scored census features; writes the fitted model."""
    model = gbm_stumps(spark, folder)
    rounds = rows_frame(spark, model.curve, GBM_STUMP_ROUND_SCHEMA)
    settings = {"base": F.lit(model.base), "learning_rate": F.lit(model.learning_rate)}
    write_table(rounds.withColumns(settings), spark, "census_gbm_stumps", "model")
    return rounds


def mse_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training MSE of the census GBM stump model after each round."""
    model = gbm_stumps(spark, folder)
    return rows_frame(spark, [{"round": r["round"], "mse": r["train_mse"]} for r in model.curve],
                      "round INT, mse DOUBLE")


def onehot_model(spark: SparkSession, folder: str) -> tuple:
    """100 rounds of depth-3 squared-loss GBM trees (nu 0.1) on one-hot features, and the raw column behind each feature."""

    def fit():
        prepared = D.census_prepared(spark, folder, one_hot=True)
        model, _ = fit_gbm(prepared.split(0.5, SEED), 100, 0.1, learner="tree", max_depth=3)
        return model, prepared.sources

    return cached_model(spark, setting_key(folder, "census", "gbm_onehot", "tree", 100, 3, 0.1, 0.5), fit)


def gbm_onehot_trees(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot census features; 100 rounds of depth-3 squared-loss GBM trees, nu 0.1."""
    return rows_frame(spark, onehot_model(spark, folder)[0].curve, GBM_TREE_ROUND_SCHEMA)


def _compare_key(folder: str) -> tuple:
    return setting_key(folder, "census", "compare", "tree", 100, 3, 0.3, 0.8)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded AdaBoost against squared-loss GBM on one split (test share 0.8)."""
    from boostwise.plans.compare import compare_job

    data = D.census_prepared(spark, folder).split(0.8, SEED)
    return compare_job(spark, data, "census_compare_classifiers", gbm_rate=0.3, key=_compare_key(folder))


def compare_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Training error of both compared census models aligned by round; AdaBoost NULL after it stopped."""
    from boostwise.plans.compare import aligned_curves

    data = D.census_prepared(spark, folder).split(0.8, SEED)
    return aligned_curves(spark, data, "census_compare_classifiers", gbm_rate=0.3, key=_compare_key(folder))


# ---------------------------------------------------------------- scoring and reports


def _stump_model_frame(spark: SparkSession, folder: str):
    model = stump_adaboost(spark, folder)
    data = D.census_prepared(spark, folder).split(0.5, SEED)
    return model, data


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the ten-round stump ensemble: share, error rate, percent, test rows."""
    model, data = _stump_model_frame(spark, folder)
    test = data.where("is_test").select("label", model.predict_column().alias("prediction"))
    return M.accuracy_report(test, "label", "prediction")


def prediction_report(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k test records with the smallest record_id: label beside the stump ensemble's class.

    Reads the test predictions written when the ten-round model was fitted;
    ``orderBy(...).limit(k)`` runs as a per-partition top-k, so only k rows
    per task move.
    """
    predictions = spark.read.parquet(stump_adaboost(spark, folder).predictions_path)
    return predictions.select("record_id", F.col("label").cast("int").alias("label"), "prediction") \
        .orderBy("record_id").limit(k)


def batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Margins and majority-vote classes for every prepared record; writes the predictions table."""
    model, data = _stump_model_frame(spark, folder)
    margin = model.margin_column()
    scored = data.select(
        F.col("id").alias("record_id"),
        F.col("label").cast("int").alias("label"),
        margin.alias("margin"),
        model.predict_column(rule="majority").alias("prediction"),
    )
    path = write_table(scored, spark, "census_batch_scoring", "predictions")
    return spark.read.parquet(path)


def vote_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-stump ensemble under the sign, majority and any vote rules side by side."""
    model, data = _stump_model_frame(spark, folder)
    scored = data.select(
        F.col("id").alias("record_id"),
        model.margin_column().alias("margin"),
        model.vote_column().alias("vote"),
    )
    a = model.alpha_sum
    return scored.select(
        "record_id", "margin",
        vote_prediction("sign", F.col("margin"), F.col("vote"), a).alias("vote_sign"),
        vote_prediction("majority", F.col("margin"), F.col("vote"), a).alias("vote_majority"),
        vote_prediction("any", F.col("margin"), F.col("vote"), a).alias("vote_any"),
    )


# ---------------------------------------------------------------- single learners


def _stump_job(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    data = D.census_prepared(spark, folder).df
    st = fit_class_stump(data, kind, F.col("label").cast("double"))
    return rows_frame(spark, [st.as_row()], STUMP_SCHEMA)


def stump_one_below(spark: SparkSession, folder: str) -> DataFrame:
    """Best stump where +1 predicts 1 below the threshold and -1 predicts 1 above it."""
    return _stump_job(spark, folder, S.STUMP_ONE_BELOW)


def stump_complement(spark: SparkSession, folder: str) -> DataFrame:
    """Best stump where +1 predicts 0 below the threshold and -1 predicts 0 at or above it."""
    return _stump_job(spark, folder, S.STUMP_COMPLEMENT)


def stump_zero_below(spark: SparkSession, folder: str) -> DataFrame:
    """Best stump where +1 predicts 0 below the threshold and -1 predicts 0 above it."""
    st = zero_below_stump(spark, folder)
    return rows_frame(spark, [st.as_row()], STUMP_SCHEMA)


def stump_predict(spark: SparkSession, folder: str) -> DataFrame:
    """The best zero-below stump applied to every prepared record."""
    st = zero_below_stump(spark, folder)
    data = D.census_prepared(spark, folder).df
    return data.select(F.col("id").alias("record_id"), F.col("label").cast("int").alias("label"),
                       st.to_column().cast("int").alias("prediction"))


def classification_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-3 weighted Gini tree on all prepared rows, weighted by the survey weight."""
    data = D.census_prepared(spark, folder, extra=("fnlwgt",)).df
    tree = grow_tree(data, S.GINI_TREE, 3, F.col("label").cast("double"), F.col("fnlwgt").cast("double"))
    return rows_frame(spark, tree.rows(), TREE_SCHEMA)


def weighted_regression_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-2 weighted squared-error tree on the 0/1 income label, weighted by survey weight."""
    data = D.census_prepared(spark, folder, extra=("fnlwgt",)).df
    tree = grow_tree(data, S.SSE_TREE, 2, F.col("label").cast("double"), F.col("fnlwgt").cast("double"))
    return rows_frame(spark, tree.rows(), TREE_SCHEMA)


# ---------------------------------------------------------------- weights


def _uniform_stump_error(spark: SparkSession, folder: str):
    st = zero_below_stump(spark, folder)
    return st, st.error


def weighted_error_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The best stump's weighted error and its learner weight under each of the five rules."""
    _, e = _uniform_stump_error(spark, folder)
    return rows_frame(spark, [{"rule": r, "error": e, "alpha": alpha_for(r, e)} for r in ALPHA_RULES],
                      "rule STRING, error DOUBLE, alpha DOUBLE")


def _reweighted(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    st, e = _uniform_stump_error(spark, folder)
    data = D.census_prepared(spark, folder).df
    y = F.col("label").cast("double")
    h = st.to_column().cast("double")
    if rule == "misses":
        a = alpha_for("full", e)
        factor = F.when(h != y, F.lit(math.exp(a))).otherwise(F.lit(1.0))
    else:
        a = alpha_for("floor", e)
        factor = F.exp(-F.lit(a) * (2 * y - 1) * (2 * h - 1))
    return M.normalized_weights(data.select(F.col("id").alias("record_id"), factor.alias("w")), "w")


def reweight_misses(spark: SparkSession, folder: str) -> DataFrame:
    """AdaBoost.M1 reweighting: missed rows times exp(alpha), then rescaled; reported as N*w."""
    return _reweighted(spark, folder, "misses")


def reweight_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential margin reweighting exp(-alpha s(y) s(h)), then rescaled; reported as N*w."""
    return _reweighted(spark, folder, "margin")


def normalize_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Survey weights rescaled to sum one over prepared records (uniform if they sum to zero)."""
    data = D.census_prepared(spark, folder, extra=("fnlwgt",)).df
    return M.normalized_weights(
        data.select(F.col("id").alias("record_id"), F.col("fnlwgt").cast("double").alias("w")), "w"
    )


# ---------------------------------------------------------------- preparation steps


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """All 14 features z-scored with population deviation, text codes included."""
    clean = D.census_clean(read_table(spark, folder, "census_records"))
    coded = prep.ordinal_encode(clean, D.CENSUS_TEXT)
    scaled = prep.standardize(coded, D.CENSUS_SURVEY)
    return scaled.select("record_id", *[F.col(c).cast("double").alias(c) for c in D.CENSUS_SURVEY])


def standardize_all(spark: SparkSession, folder: str) -> DataFrame:
    """The z-scored record key and six numeric features of ``standardized_features``.

    The eight coded text columns are scaled by the same rule; this report
    keeps the numeric ones, whose values do not depend on the coding.
    """
    return standardized_features(spark, folder).select("record_id", *D.CENSUS_NUMERIC)


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only the six numeric columns z-scored; the text columns and times pass unchanged."""
    clean = D.census_clean(read_table(spark, folder, "census_records"))
    scaled = prep.standardize(clean, D.CENSUS_NUMERIC)
    return scaled.select("record_id", *D.CENSUS_NUMERIC)


def assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared records as a label and the ordered array of 14 numeric features."""
    data = D.census_prepared(spark, folder).df
    return data.select(F.col("id").alias("record_id"), "features", F.col("label").cast("int").alias("label"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded-hash split of the records, share 0.3: u and is_test per record_id."""
    ids = read_table(spark, folder, "census_records").select("record_id").distinct()
    return with_hash_split(ids, "record_id", 0.3, SEED, keep_u=True).select("record_id", "u", "is_test")


def train_test_split_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly ceil(0.3 N) records in test: those with the smallest (u, record_id)."""
    ids = read_table(spark, folder, "census_records").select("record_id").distinct()
    return with_exact_split(ids, "record_id", 0.3, SEED).select("record_id", "is_test")


def ordinal_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Code dictionary of the eight text columns over all rows: sorted trimmed values coded 0..k-1."""
    raw = prep.trim_string_columns(read_table(spark, folder, "census_records"), D.CENSUS_TEXT)
    return prep.ordinal_dictionary(raw, D.CENSUS_TEXT)


def select_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns of the census schema other than the income label, with their positions."""
    schema = read_table(spark, folder, "census_records").schema
    rows = [{"position": i, "column": c} for i, c in prep.select_categorical(schema, exclude=["income"])]
    return rows_frame(spark, rows, "position INT, column STRING")


def label_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's income text beside its 0/1 label (trimmed text equal to '>50K')."""
    raw = read_table(spark, folder, "census_records")
    return raw.select("record_id", "income", prep.label_equals(F.col("income"), D.CENSUS_POSITIVE).alias("label"))


# ---------------------------------------------------------------- binned search


def quantile_bins(spark: SparkSession, folder: str, bins: int = 32) -> DataFrame:
    """Approximate quantile cut points per feature for binned split search."""
    data = D.census_prepared(spark, folder).df
    return S.quantile_cuts(data, bins)


def binned_stump_search(spark: SparkSession, folder: str, bins: int = 32) -> DataFrame:
    """Zero-below stump searched only over quantile cut points.

    Each value is replaced by the largest cut at or below it, or by minus
    infinity below every cut, so the exact search over the binned features
    can only place thresholds at cut points (``x < cut`` splits raw and
    binned values alike). The winning stump is then scored on the raw
    features as well, to show what the approximation costs; the per-value
    work shrinks from every distinct value to at most ``bins`` per feature.
    """
    data = D.census_prepared(spark, folder).df
    cuts: dict[int, list[float]] = {}
    for r in S.quantile_cuts(data, bins).collect():
        cuts.setdefault(int(r["feature"]), []).append(float(r["cut"]))
    pairs = []
    for j, cs in sorted(cuts.items()):
        pairs += [F.lit(j), F.lit(sorted(set(cs)))]
    cut_map = F.create_map(*pairs)
    binned_features = F.transform(
        F.col("features"),
        lambda x, j: F.coalesce(
            F.array_max(F.filter(F.try_element_at(cut_map, j), lambda c: c <= x)),
            F.lit(float("-inf")),
        ),
    )
    binned = data.select(binned_features.alias("features"), "label")
    st = fit_class_stump(binned, S.STUMP_ZERO_BELOW, F.col("label").cast("double"))
    raw_error = data.agg(F.avg((st.to_column() != F.col("label")).cast("double"))).collect()[0][0]
    row = st.as_row()
    row.update({"binned_error": st.error, "error": raw_error, "bins": bins})
    return rows_frame(spark, [row], "feature INT, threshold DOUBLE, polarity INT, binned_error DOUBLE, error DOUBLE, bins INT")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Hash share u(42, record_id) in DuckDB syntax.
_U_SQL = "('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0"

# Census rows as the model jobs prepare them: one per record_id, trimmed, complete.
_PREPARED_CTE = """
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) AS rn FROM census_records) WHERE rn = 1
), prepared AS (
  SELECT record_id, age, trim(workclass) AS workclass, fnlwgt, trim(education) AS education, education_num,
         trim(marital_status) AS marital_status, trim(occupation) AS occupation, trim(relationship) AS relationship,
         trim(race) AS race, trim(sex) AS sex, capital_gain, capital_loss, hours_per_week,
         trim(native_country) AS native_country, trim(income) AS income, collected_at, loaded_at
  FROM one
  WHERE age IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL AND education IS NOT NULL
    AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL
    AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL AND capital_gain IS NOT NULL
    AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL AND native_country IS NOT NULL AND income IS NOT NULL
)
"""

INCOME_LABEL_SQL = """
SELECT record_id, income, CASE WHEN trim(income) = '>50K' THEN 1 ELSE 0 END AS label FROM census_records
"""

HASH_SPLIT_SQL = f"""
SELECT record_id, u, u < 0.3 AS is_test
FROM (SELECT DISTINCT record_id FROM census_records) ids, LATERAL (SELECT {_U_SQL} AS u)
"""

EXACT_SPLIT_SQL = f"""
WITH ids AS (SELECT DISTINCT record_id FROM census_records),
h AS (SELECT record_id, {_U_SQL} AS u FROM ids),
r AS (SELECT record_id, row_number() OVER (ORDER BY u, record_id) AS rk, count(*) OVER () AS n FROM h)
SELECT record_id, rk <= ceil(0.3 * n) AS is_test FROM r
"""

CATEGORY_CODES_SQL = """
WITH v AS (
  SELECT DISTINCT 'workclass' AS "column", trim(workclass) AS value FROM census_records WHERE workclass IS NOT NULL
  UNION ALL SELECT DISTINCT 'education', trim(education) FROM census_records WHERE education IS NOT NULL
  UNION ALL SELECT DISTINCT 'marital_status', trim(marital_status) FROM census_records WHERE marital_status IS NOT NULL
  UNION ALL SELECT DISTINCT 'occupation', trim(occupation) FROM census_records WHERE occupation IS NOT NULL
  UNION ALL SELECT DISTINCT 'relationship', trim(relationship) FROM census_records WHERE relationship IS NOT NULL
  UNION ALL SELECT DISTINCT 'race', trim(race) FROM census_records WHERE race IS NOT NULL
  UNION ALL SELECT DISTINCT 'sex', trim(sex) FROM census_records WHERE sex IS NOT NULL
  UNION ALL SELECT DISTINCT 'native_country', trim(native_country) FROM census_records WHERE native_country IS NOT NULL
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT "column", value FROM v)
"""

SURVEY_WEIGHT_SHARE_SQL = _PREPARED_CTE + """
SELECT record_id,
       CASE WHEN sum(fnlwgt) OVER () = 0 THEN 1.0
            ELSE fnlwgt * count(*) OVER () / sum(fnlwgt) OVER () END AS n_w
FROM prepared
"""

NUMERIC_ZSCORE_SQL = _PREPARED_CTE + """
SELECT record_id,
  CASE WHEN stddev_pop(age) OVER () = 0 THEN 0 ELSE (age - avg(age) OVER ()) / stddev_pop(age) OVER () END AS age,
  CASE WHEN stddev_pop(fnlwgt) OVER () = 0 THEN 0 ELSE (fnlwgt - avg(fnlwgt) OVER ()) / stddev_pop(fnlwgt) OVER () END AS fnlwgt,
  CASE WHEN stddev_pop(education_num) OVER () = 0 THEN 0 ELSE (education_num - avg(education_num) OVER ()) / stddev_pop(education_num) OVER () END AS education_num,
  CASE WHEN stddev_pop(capital_gain) OVER () = 0 THEN 0 ELSE (capital_gain - avg(capital_gain) OVER ()) / stddev_pop(capital_gain) OVER () END AS capital_gain,
  CASE WHEN stddev_pop(capital_loss) OVER () = 0 THEN 0 ELSE (capital_loss - avg(capital_loss) OVER ()) / stddev_pop(capital_loss) OVER () END AS capital_loss,
  CASE WHEN stddev_pop(hours_per_week) OVER () = 0 THEN 0 ELSE (hours_per_week - avg(hours_per_week) OVER ()) / stddev_pop(hours_per_week) OVER () END AS hours_per_week
FROM prepared
"""

# Text columns of the census table other than the label, with 0-based positions.
CATEGORICAL_COLUMNS_SQL = """
SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name AS "column"
FROM information_schema.columns
WHERE table_name = 'census_records' AND data_type = 'VARCHAR' AND column_name <> 'income'
"""

# Prepared census rows as the 14 features in source order, text coded by sorted value, and the label.
_ASSEMBLED_SELECT = """
SELECT record_id,
  [age, dense_rank() OVER (ORDER BY workclass) - 1, fnlwgt, dense_rank() OVER (ORDER BY education) - 1,
   education_num, dense_rank() OVER (ORDER BY marital_status) - 1, dense_rank() OVER (ORDER BY occupation) - 1,
   dense_rank() OVER (ORDER BY relationship) - 1, dense_rank() OVER (ORDER BY race) - 1,
   dense_rank() OVER (ORDER BY sex) - 1, capital_gain, capital_loss, hours_per_week,
   dense_rank() OVER (ORDER BY native_country) - 1]::DOUBLE[] AS features,
  CASE WHEN income = '>50K' THEN 1 ELSE 0 END AS label
FROM prepared
"""

ASSEMBLED_FEATURES_SQL = _PREPARED_CTE + _ASSEMBLED_SELECT


def _stump_sql(error_pos: str, error_neg: str) -> str:
    """Best classification stump by exhaustive SQL over every feature and observed value.

    ``error_pos`` and ``error_neg`` give the misclassified count of each
    polarity from the class counts below (``_lt``), at or below (``_le``) and
    in total (``_n``); ties go to the lowest feature, threshold, then +1.
    """
    return _PREPARED_CTE + f"""
, assembled AS ({_ASSEMBLED_SELECT})
, ex AS (SELECT generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS value, label FROM assembled)
, stats AS (SELECT feature, value, sum(label) AS a, count(*) - sum(label) AS b FROM ex GROUP BY feature, value)
, pref AS (
  SELECT feature, value,
    sum(a) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_le,
    sum(b) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b_le,
    coalesce(sum(a) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS a_lt,
    coalesce(sum(b) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_lt,
    sum(a) OVER (PARTITION BY feature) AS a_n, sum(b) OVER (PARTITION BY feature) AS b_n
  FROM stats)
, cand AS (
  SELECT feature, value AS threshold, 1 AS polarity, ({error_pos}) / (a_n + b_n) AS error FROM pref
  UNION ALL
  SELECT feature, value, -1, ({error_neg}) / (a_n + b_n) FROM pref)
SELECT CAST(feature AS INTEGER) AS feature, threshold, CAST(polarity AS INTEGER) AS polarity, error
FROM cand ORDER BY round(error, 10), feature, threshold, polarity DESC LIMIT 1
"""


# The three stump rules: +1 predicts 0 below t (zero-below, complement) or 1 below t (one-below).
ZERO_BELOW_STUMP_SQL = _stump_sql("a_lt + (b_n - b_lt)", "(a_n - a_le) + b_le")
COMPLEMENT_STUMP_SQL = _stump_sql("a_lt + (b_n - b_lt)", "(a_n - a_lt) + b_lt")
ONE_BELOW_STUMP_SQL = _stump_sql("b_lt + (a_n - a_lt)", "(b_n - b_le) + a_le")

# The zero-below stump's 0/1 output beside the label for every prepared record.
_STUMP_OUTPUT_CTE = _PREPARED_CTE + f"""
, assembled AS ({_ASSEMBLED_SELECT})
, st AS ({ZERO_BELOW_STUMP_SQL})
, scored AS (
  SELECT a.record_id, a.label, st.error,
    CAST(CASE WHEN st.polarity = 1 THEN (CASE WHEN a.features[st.feature + 1] < st.threshold THEN 0 ELSE 1 END)
              ELSE (CASE WHEN a.features[st.feature + 1] > st.threshold THEN 0 ELSE 1 END) END AS INTEGER) AS prediction
  FROM assembled a CROSS JOIN st)
"""

STUMP_OUTPUT_SQL = _STUMP_OUTPUT_CTE + """
SELECT record_id, label, prediction FROM scored
"""

# The stump's weighted error under uniform weights and its learner weight under each rule (eps = 1e-10).
WEIGHT_RULES_SQL = f"""
SELECT rule, error,
  CASE rule
    WHEN 'full' THEN ln((1 - CASE WHEN error = 0 THEN 1e-10 ELSE error END) / CASE WHEN error = 0 THEN 1e-10 ELSE error END)
    WHEN 'smoothed' THEN 0.5 * ln((1 - error + 1e-10) / (error + 1e-10))
    WHEN 'floor' THEN 0.5 * ln((1 - CASE WHEN error = 0 THEN 1e-10 ELSE error END) / CASE WHEN error = 0 THEN 1e-10 ELSE error END)
    WHEN 'clip' THEN 0.5 * ln((1 - least(greatest(error, 1e-10), 1 - 1e-10)) / least(greatest(error, 1e-10), 1 - 1e-10))
    WHEN 'guarded' THEN CASE WHEN error > 0.5 THEN NULL WHEN error = 0 THEN 1.0
                             ELSE 0.5 * ln((1 - error + 1e-10) / (error + 1e-10)) END
  END AS alpha
FROM ({ZERO_BELOW_STUMP_SQL}) st, (VALUES ('full'), ('smoothed'), ('floor'), ('clip'), ('guarded')) r(rule)
"""

# Exponential margin reweighting with the floor rule's alpha, rescaled and reported as N * w.
MARGIN_REWEIGHT_SQL = _STUMP_OUTPUT_CTE + """
, w AS (
  SELECT record_id,
    exp(-(0.5 * ln((1 - CASE WHEN error = 0 THEN 1e-10 ELSE error END) / CASE WHEN error = 0 THEN 1e-10 ELSE error END))
        * (2 * label - 1) * (2 * prediction - 1)) AS w
  FROM scored)
SELECT record_id, w * count(*) OVER () / sum(w) OVER () AS n_w FROM w
"""

# AdaBoost.M1 reweighting: missed rows times exp(alpha) under the full rule, rescaled and reported as N * w.
MISS_REWEIGHT_SQL = _STUMP_OUTPUT_CTE + """
, w AS (
  SELECT record_id,
    CASE WHEN prediction <> label
         THEN exp(ln((1 - CASE WHEN error = 0 THEN 1e-10 ELSE error END) / CASE WHEN error = 0 THEN 1e-10 ELSE error END))
         ELSE 1.0 END AS w
  FROM scored)
SELECT record_id, w * count(*) OVER () / sum(w) OVER () AS n_w FROM w
"""
