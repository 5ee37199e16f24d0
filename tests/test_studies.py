"""Joint training, saved models and the study jobs, against separate fits and plain counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from boostwise.operators.boosting import AdaBoostPlan, GBMPlan, fit_adaboost, fit_gbm, fit_models
from boostwise.operators import training
from test_boosting import classification_data, dataset


def test_models_trained_together_equal_those_trained_alone(spark):
    X, y, is_test = classification_data(4, n=80)
    data = dataset(spark, X, y, is_test).withColumn("fold", (F.col("id") % 2).cast("int"))
    half = F.col("fold") == 1
    ada, gbm, other = fit_models(data, [AdaBoostPlan(3, max_depth=2, alpha_rule="clip"), GBMPlan(4, 0.3, max_depth=2),
                                        AdaBoostPlan(2, "stump", trains=half, tests=~half)])
    alone, _ = fit_adaboost(data, 3, max_depth=2, alpha_rule="clip")
    assert ada.curve == alone.curve and ada.learners == alone.learners
    assert gbm.curve == fit_gbm(data, 4, 0.3, max_depth=2)[0].curve
    assert other.curve == fit_adaboost(data.withColumn("is_test", ~half), 2, learner="stump")[0].curve


def test_many_models_on_a_small_table_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(training, "ROWS_OF_A_TASK", 100)
    X, y, is_test = classification_data(4, n=80)
    data = dataset(spark, X, y, is_test)
    for models, tasks in ((1, 1), (2, min(2, spark.sparkContext.defaultParallelism))):
        with training.TrainingTable(data, [~F.col("is_test")] * models, [F.col("is_test")] * models) as table:
            assert table.parts == tasks


@pytest.mark.parametrize("plan", [AdaBoostPlan(2), GBMPlan(2, 0.1)])
def test_classifiers_refuse_other_labels(spark, plan):
    X, y, is_test = classification_data(6, n=30)
    y[3] = 2
    with pytest.raises(ValueError, match="label other than 0 and 1"):
        fit_models(dataset(spark, X, y, is_test), [plan])


def test_gains_add_up_to_the_error_removed(spark):
    # With rate 1 a round removes from the squared error what its splits gain.
    X, y, _ = classification_data(9, n=70)
    model, _ = fit_gbm(dataset(spark, X, y, np.zeros(70, bool)), 3, 1.0, max_depth=2)
    errors = [float(((y - y.mean()) ** 2).sum()), *(70 * point["train_mse"] for point in model.curve)]
    for gains, before, after in zip(model.gains, errors, errors[1:]):
        assert sum(gains.values()) == pytest.approx(before - after)
