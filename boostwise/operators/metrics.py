"""Evaluation: accuracy, regression errors, confusion counts, paired t test, disagreement.

Each metric is one aggregation over the scored rows. Reports come back as
``(metric, value)`` frames built with ``stack`` inside the plan, except the
t test, whose p-value is a function of the single aggregated row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boostwise.functions.stats import student_t_two_sided_p


def _stack(agg: DataFrame, names: list[str]) -> DataFrame:
    expr = "stack({n}, {pairs}) as (metric, value)".format(
        n=len(names), pairs=", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in names)
    )
    return agg.selectExpr(expr)


def accuracy_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """accuracy, error = 1 - accuracy, percent (half-even to 2 places) and test_rows."""
    correct = (F.col(label) == F.col(prediction)).cast("double")
    agg = df.agg(F.avg(correct).alias("accuracy"), F.count(F.lit(1)).alias("test_rows"))
    agg = agg.select(
        "accuracy",
        (F.lit(1.0) - F.col("accuracy")).alias("error"),
        F.bround(F.col("accuracy") * 100, 2).alias("percent"),
        "test_rows",
    )
    return _stack(agg, ["accuracy", "error", "percent", "test_rows"])


def regression_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """mse, rmse and r2 = 1 - SSE/SST; a constant target gives 1 when exact, else 0."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = df.agg(
        F.avg(F.pow(y - p, 2)).alias("mse"),
        F.var_pop(y).alias("var"),
    )
    r2 = F.when(F.col("var") == 0, F.when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - F.col("mse") / F.col("var")
    )
    agg = agg.select("mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
    return _stack(agg, ["mse", "rmse", "r2"])


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes=(0, 1)) -> DataFrame:
    """Counts by (label, prediction) over the full class grid, zero cells included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label INT, prediction INT")
    counts = df.groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).count()
    return (
        grid.join(F.broadcast(counts), ["label", "prediction"], "left")
        .select("label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n"))
    )


def confusion_counts(df: DataFrame, label: str, prediction: str, prefix: str) -> list:
    """tn, fp, fn, tp as aggregate columns named ``<prefix>_tn`` ..."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    return [
        F.count_if((y == 0) & (p == 0)).alias(f"{prefix}_tn"),
        F.count_if((y == 0) & (p == 1)).alias(f"{prefix}_fp"),
        F.count_if((y == 1) & (p == 0)).alias(f"{prefix}_fn"),
        F.count_if((y == 1) & (p == 1)).alias(f"{prefix}_tp"),
    ]


def paired_t_columns(a: str, b: str) -> list:
    d = F.col(a).cast("double") - F.col(b).cast("double")
    return [
        F.count(d).alias("_n"),
        F.avg(d).alias("_mean"),
        F.stddev_samp(d).alias("_sd"),
    ]


def paired_t_from(n: int, mean: float | None, sd: float | None) -> dict:
    """t, df and two-sided p from the aggregated differences; NULL when n < 2 or sd = 0."""
    if n is None or n < 2 or sd is None or sd == 0 or mean is None:
        return {"t": None, "df": float(n - 1) if n else None, "p": None}
    t = mean / (sd / math.sqrt(n))
    return {"t": t, "df": float(n - 1), "p": student_t_two_sided_p(t, n - 1)}


def paired_t_test(df: DataFrame, a: str, b: str) -> dict:
    """Paired t test of columns ``a`` and ``b``: n, mean_diff, t, df, p."""
    r = df.agg(*paired_t_columns(a, b)).collect()[0]
    out = {"n": float(r["_n"]), "mean_diff": r["_mean"]}
    out.update(paired_t_from(r["_n"], r["_mean"], r["_sd"]))
    return out


def disagreement_rows(df: DataFrame, key: str, label: str, a: str, b: str) -> DataFrame:
    """Per row: both predictions and ``differs`` = 1 where they differ."""
    return df.select(
        F.col(key), F.col(label).cast("int").alias("label"),
        F.col(a).cast("int").alias("ada"), F.col(b).cast("int").alias("gbm"),
        (F.col(a) != F.col(b)).cast("int").alias("differs"),
    )


def normalized_weights(df: DataFrame, weight: str) -> DataFrame:
    """``n_w = N * w / sum(w)``; when the weights sum to zero every row gets 1 (uniform)."""
    r = df.agg(F.sum(F.col(weight)).alias("s"), F.count(F.lit(1)).alias("n")).collect()[0]
    s, n = r["s"] or 0.0, r["n"]
    keys = [c for c in df.columns if c != weight]
    if s == 0:
        return df.select(*keys, F.lit(1.0).alias("n_w"))
    return df.select(*keys, (F.col(weight) * F.lit(float(n) / s)).alias("n_w"))
