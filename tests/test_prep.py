"""Column functions, encoders, scalers, splits, metrics and text scans on small hand-made rows."""

from __future__ import annotations

import hashlib
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boostwise.functions import alpha_for, unit_hash
from boostwise.operators import metrics as M
from boostwise.operators import prep
from boostwise.operators.splits import with_exact_split, with_hash_split
from boostwise.sources import csv_header_scan, csv_named_scan, csv_padded_scan, vector_table_scan


def test_alpha_rules_at_zero_error():
    assert alpha_for("full", 0.0) == pytest.approx(23.025850929940457)
    assert alpha_for("smoothed", 0.0) == pytest.approx(11.512925464970229)
    assert alpha_for("floor", 0.0) == pytest.approx(11.512925464970229)
    assert alpha_for("clip", 0.0) == pytest.approx(11.512925464970229)
    assert alpha_for("guarded", 0.0) == 1.0
    assert alpha_for("guarded", 0.6) is None
    assert alpha_for("clip", 1.0) == pytest.approx(-11.512925464970229)


def test_unit_hash_is_md5_prefix_over_two_to_the_32(spark):
    keys = [0, 1, 42, 123456789012, -7]
    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT")
    got = {r["k"]: r["u"] for r in df.select("k", unit_hash("k", 42).alias("u")).collect()}
    for k in keys:
        want = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert got[k] == want


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    a = {r["k"] for r in with_hash_split(df.repartition(1), "k", 0.3).where("is_test").collect()}
    b = {r["k"] for r in with_hash_split(df.repartition(9), "k", 0.3).where("is_test").collect()}
    assert a == b and 100 < len(a) < 200


@pytest.mark.parametrize("share", [0.3, 0.5, 0.001, 0.999])
def test_exact_split_takes_the_smallest_hashes(spark, share):
    n = 777
    df = spark.range(n).withColumnRenamed("id", "k")
    got = {r["k"] for r in with_exact_split(df.repartition(5), "k", share, buckets=64).where("is_test").collect()}
    us = sorted((int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32, k) for k in range(n))
    want = {k for _, k in us[: math.ceil(share * n)]}
    assert got == want


def test_labels(spark):
    df = spark.createDataFrame([(" >50K",), (">50K.",), (None,), ("<=50K",)], "income STRING")
    got = [r[0] for r in df.select(prep.label_equals(F.col("income"), ">50K")).collect()]
    assert got == [1, 0, 0, 0]
    df = spark.createDataFrame([("Dropout",), ("dropout",), (None,), ("Graduate",)], "t STRING")
    got = [r[0] for r in df.select(prep.label_map(F.col("t"), {"Dropout": 0, "Graduate": 1})).collect()]
    assert got == [0, None, None, 1]
    df = spark.createDataFrame([(0,), (1,), (4,)], "target INT")
    assert [r[0] for r in df.select(prep.signed_labels(prep.label_above(F.col("target"), 0))).collect()] == [-1, 1, 1]


def test_ordinal_encoding_sorts_by_code_point_and_ignores_nulls(spark):
    # Made-up categories with mixed case and a repeated row.
    df = spark.createDataFrame([(1, "b"), (2, "B"), (3, None), (4, "a"), (4, "a"), (5, "?")], "id INT, c STRING")
    got = sorted((r["id"], r["c"]) for r in prep.ordinal_encode(df, ["c"]).collect())
    # Code-point order: ? < B < a < b
    assert got == [(1, 3), (2, 1), (3, None), (4, 2), (4, 2), (5, 0)]


def test_nullable_encoding_treats_null_as_nan_category(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "nan"), (4, "z")], "id INT, c STRING")
    coded = prep.ordinal_encode(prep.nullable_as_token(df, ["c"]), ["c"])
    assert sorted((r["id"], r["c"]) for r in coded.collect()) == [(1, 1), (2, 0), (3, 0), (4, 2)]


def test_numeric_encoding_orders_numbers_not_text(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 9.0), (3, 100.0), (4, 9.0)], "id INT, v DOUBLE")
    coded = prep.ordinal_encode(df, ["v"], numeric=True)
    assert sorted((r["id"], r["v"]) for r in coded.collect()) == [(1, 1), (2, 0), (3, 2), (4, 0)]


def test_one_hot_keeps_every_category_after_other_columns(spark):
    df = spark.createDataFrame([(1, "b", 5), (2, "a", 6), (3, "b", 7)], "id INT, c STRING, n INT")
    out, names = prep.one_hot_encode(df, ["c"])
    assert names == ["c_a", "c_b"] and out.columns == ["id", "n", "c_a", "c_b"]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, 5, 0, 1), (2, 6, 1, 0), (3, 7, 0, 1)]


def test_standardize_uses_population_deviation_and_zeroes_constants(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "x DOUBLE, k DOUBLE")
    rows = prep.standardize(df, ["x", "k"]).collect()
    sd = math.sqrt(2 / 3)
    assert [r["x"] for r in rows] == pytest.approx([-1 / sd, 0.0, 1 / sd])
    assert [r["k"] for r in rows] == [0.0, 0.0, 0.0]


def test_drop_incomplete_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "id INT, x DOUBLE")
    assert [r["id"] for r in prep.drop_incomplete(df).collect()] == [1]


def test_metrics(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (1, 1), (0, 0)], "y INT, p INT")
    acc = {r["metric"]: r["value"] for r in M.accuracy_report(df, "y", "p").collect()}
    assert acc == {"accuracy": 0.75, "error": 0.25, "percent": 75.0, "test_rows": 4.0}
    cm = {(r["label"], r["prediction"]): r["n"] for r in M.confusion_matrix(df.where("y = 1"), "y", "p").collect()}
    assert cm == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}
    const = spark.createDataFrame([(3.0, 3.0), (3.0, 3.0)], "y DOUBLE, p DOUBLE")
    reg = {r["metric"]: r["value"] for r in M.regression_report(const, "y", "p").collect()}
    assert reg["r2"] == 1.0 and reg["mse"] == 0.0
    off = spark.createDataFrame([(3.0, 4.0), (3.0, 3.0)], "y DOUBLE, p DOUBLE")
    assert {r["metric"]: r["value"] for r in M.regression_report(off, "y", "p").collect()}["r2"] == 0.0


def test_paired_t_test_is_null_without_variation(spark):
    same = spark.createDataFrame([(1, 0), (1, 0), (1, 0)], "a INT, b INT")
    res = M.paired_t_test(same, "a", "b")
    assert res["t"] is None and res["p"] is None and res["df"] == 2.0
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 1), (1, 0)], "a INT, b INT")
    res = M.paired_t_test(df, "a", "b")
    d = [1, 0, 0, 1]
    m = sum(d) / 4
    sd = math.sqrt(sum((x - m) ** 2 for x in d) / 3)
    assert res["t"] == pytest.approx(m / (sd / 2)) and res["df"] == 3.0


def test_header_scan_infers_types_and_reads_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="boostwise-scan-")
    path = os.path.join(folder, "in.csv")
    with open(path, "w") as fh:
        fh.write("id;grade;name;flag\n1;12.5;a b;NA\n2;;c;1\n3;7;N/A;0\n")
    df = csv_header_scan(spark, path, sep=";")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "bigint"), ("grade", "double"), ("name", "string"), ("flag", "bigint")]
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 12.5, "a b", None), (2, None, "c", 1), (3, 7.0, None, 0)]


def test_padded_and_named_scans(spark):
    folder = tempfile.mkdtemp(prefix="boostwise-scan-")
    path = os.path.join(folder, "in.txt")
    with open(path, "w") as fh:
        fh.write("39, State-gov, ?, <=50K\n50, ?, 13, >50K\n")
    schema = T.StructType([T.StructField("age", T.IntegerType()), T.StructField("workclass", T.StringType()),
                           T.StructField("edu", T.IntegerType()), T.StructField("income", T.StringType())])
    padded = [tuple(r) for r in csv_padded_scan(spark, path, schema, missing_tokens=["?"]).collect()]
    assert sorted(padded) == [(39, "State-gov", None, "<=50K"), (50, None, 13, ">50K")]
    named = csv_named_scan(spark, path, schema, sep=",", missing_tokens=["?"])
    assert sorted(r["workclass"] for r in named.collect() if r["workclass"]) == [" State-gov"]


def test_vector_scan_keeps_nan_and_drops_malformed_vectors(spark):
    rows = [(1, [1.0, float("nan")], 0), (2, None, 1), (3, [1.0], 1), (4, [2.0, 3.0], 1)]
    df = spark.createDataFrame(rows, "sid BIGINT, features ARRAY<DOUBLE>, label INT")
    got = vector_table_scan(df, "sid", length=2).orderBy("row_id", "feature").collect()
    assert [(r["row_id"], r["feature"], r["label"]) for r in got] == [(1, 0, 0), (1, 1, 0), (4, 0, 1), (4, 1, 1)]
    assert math.isnan(got[1]["value"])
