"""Jobs over the survey tables, compared with their SQL statements run in DuckDB.

Runs on the smallest scale and on the copy of the tables that carries nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import contextlib
import io
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boostwise.plans import census, heart, ingest, student, wine
from conftest import data_dir

TABLES = ["census_records", "student_records", "heart_exams", "wine_samples", "experiment_configs"]

JOBS_WITH_SQL = [
    (census.label_equals, census.INCOME_LABEL_SQL),
    (census.train_test_split, census.HASH_SPLIT_SQL),
    (census.train_test_split_exact, census.EXACT_SPLIT_SQL),
    (census.ordinal_dictionary, census.CATEGORY_CODES_SQL),
    (census.normalize_weights, census.SURVEY_WEIGHT_SHARE_SQL),
    (census.standardize_columns, census.NUMERIC_ZSCORE_SQL),
    (census.standardize_all, census.NUMERIC_ZSCORE_SQL),
    (census.select_categorical, census.CATEGORICAL_COLUMNS_SQL),
    (census.assemble, census.ASSEMBLED_FEATURES_SQL),
    (census.stump_zero_below, census.ZERO_BELOW_STUMP_SQL),
    (census.stump_complement, census.COMPLEMENT_STUMP_SQL),
    (census.stump_one_below, census.ONE_BELOW_STUMP_SQL),
    (census.stump_predict, census.STUMP_OUTPUT_SQL),
    (census.weighted_error_rules, census.WEIGHT_RULES_SQL),
    (census.reweight_margin, census.MARGIN_REWEIGHT_SQL),
    (census.reweight_misses, census.MISS_REWEIGHT_SQL),
    (student.regression_stump_single, student.SINGLE_FEATURE_STUMP_SQL),
    (student.keep_classes, student.LISTED_CLASSES_SQL),
    (student.label_map, student.OUTCOME_CODE_SQL),
    (student.drop_missing_target, student.GRADED_STUDENTS_SQL),
    (student.mean_residuals, student.MEAN_RESIDUAL_SQL),
    (student.ordinal_encode_nullable, student.NULLABLE_TEXT_CODES_SQL),
    (ingest.student_ingest, student.CANONICAL_OUTCOME_SQL),
    (heart.label_above, heart.DISEASE_LABEL_SQL),
    (heart.signed_labels, heart.SIGNED_DISEASE_SQL),
    (heart.drop_incomplete, heart.COMPLETE_EXAMS_SQL),
    (heart.ingest, heart.TYPED_EXAMS_SQL),
    (heart.ordinal_encode_numeric, heart.NUMERIC_CATEGORY_CODES_SQL),
    (heart.split_candidates, heart.CANDIDATE_THRESHOLDS_SQL),
    (wine.exclude_class, wine.KEPT_CLASSES_SQL),
    (wine.vector_scan, wine.FLAT_VECTORS_SQL),
    (wine.ingest, wine.VALID_VECTORS_SQL),
]


def _cell(v):
    if v is None or (pd.api.types.is_scalar(v) and pd.isna(v)):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", JOBS_WITH_SQL, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j, _ in JOBS_WITH_SQL])
def test_job_matches_its_sql(spark, folder, duck, job, sql):
    got = job(spark, folder).toPandas()
    want = duck.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)


def test_census_ingest_keeps_one_row_per_agreeing_record(spark, folder):
    out = ingest.census_ingest(spark, folder)
    raw = spark.read.parquet(os.path.join(folder, "census_records.parquet"))
    n = out.count()
    assert n == out.select("record_id").distinct().count()
    usable = raw.where(F.col("hours_per_week").isNotNull() & F.col("income").isNotNull())
    # Copies of a record are whole copies here, so every usable record stays.
    assert n == usable.select("record_id").distinct().count()
    assert out.where(F.col("workclass").startswith(" ")).count() == 0
    # A rerun gives the same rows.
    again = ingest.census_ingest(spark, folder)
    assert again.count() == n and again.exceptAll(out).count() == 0


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scoring_is_one_projection_without_shuffle_or_python(spark):
    folder = data_dir("sf0.001")
    from boostwise.operators.learners import Tree
    data = census.D.census_prepared(spark, folder).df
    tree = Tree(splits={1: (0, 40.5), 2: (10, 5000.0)}, values={1: 0.0, 2: 0.0, 3: 1.0, 4: 0.0, 5: 1.0})
    plan = _plan(data.select("id", tree.to_column().alias("h")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only exchange is the one that collapses re-delivered copies.
    assert plan.count("Exchange") == 1


def test_scans_read_only_needed_columns_and_push_filters(spark):
    folder = data_dir("sf0.001")
    plan = _plan(wine.exclude_class(spark, folder))
    assert "PushedFilters: [IsNotNull(label), Not(EqualTo(label,2))]" in plan, plan
    plan = _plan(census.D.census_prepared(spark, folder).df)
    assert "remarks" not in plan.split("ReadSchema:")[1]


def test_binned_search_thresholds_are_cut_points_and_never_beat_the_exact_stump(spark):
    folder = data_dir("sf0.001")
    binned = census.binned_stump_search(spark, folder).first()
    exact = census.stump_zero_below(spark, folder).first()
    cuts = {(r["feature"], r["cut"]) for r in census.quantile_bins(spark, folder).collect()}
    assert (binned["feature"], binned["threshold"]) in cuts or binned["threshold"] == float("-inf")
    assert binned["error"] >= exact["error"] - 1e-12


def test_a_report_keeps_its_rows_after_another_folder_is_read(spark):
    first = census.prediction_report(spark, data_dir("sf0.001")).collect()
    census.prediction_report(spark, data_dir("odd")).collect()
    assert census.prediction_report(spark, data_dir("sf0.001")).collect() == first


def test_categories_with_a_dot_become_features(spark):
    from boostwise.operators import prep

    rows = spark.createDataFrame([(1, "a.b", 0), (2, "c", 1)], "id int, kind string, y int")
    encoded, names = prep.one_hot_encode(rows, ["kind"])
    got = prep.assemble_features(encoded, "id", names, F.col("y")).orderBy("id").collect()
    assert [r["features"] for r in got] == [[1.0, 0.0], [0.0, 1.0]]
