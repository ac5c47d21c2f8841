"""Test dense network training (many rows, few features) against MLlib fits on the same data."""

import pytest
from pyspark.sql.functions import expr

from tests.test_large_training_sets import make_feature_df
from vulnlake.ml import classifiers, dense_network
from vulnlake.ml.classifiers import Learner
from vulnlake.ml.training_sets import NO_FOLD, build_training_sets


@pytest.mark.parametrize(
    ("classes", "settings", "summed_from"),
    [
        (2, {"layers": [8, 4], "maxIter": 14}, 64),
        (3, {"layers": [3], "maxIter": 3, "blockSize": 50, "seed": 7}, 0),
        (2, {"layers": [3], "maxIter": 40, "tol": 0.03}, 64),
    ],
)
def test_folds_share_data_passes_and_match_mllib_weights(
    spark, monkeypatch, classes, settings, summed_from
):
    df = (
        make_feature_df(spark, classes)
        .drop("terms")
        .withColumn("fold", expr("int(id % 3)"))
    )
    folds = build_training_sets(df, ["id"], [NO_FOLD, 0, 2])
    learner = Learner("network", settings)
    mllib_fits = learner.fit_each(folds)
    folds_per_pass = []
    mean_losses = dense_network._mean_losses
    monkeypatch.setattr(
        dense_network,
        "_mean_losses",
        lambda *args: folds_per_pass.append(len(args[-1])) or mean_losses(*args),
    )
    monkeypatch.setattr(dense_network, "SUMMED_FROM_TASKS", summed_from)
    monkeypatch.setattr(classifiers, "DENSE_NETWORK_FROM_ROWS", 0)
    for actual, expected in zip(learner.fit_each(folds), mllib_fits, strict=True):
        assert actual.models[0].weights.toArray() == pytest.approx(
            expected.models[0].weights.toArray(), abs=1e-7
        )
    assert folds_per_pass[:3] == [3] * 3
