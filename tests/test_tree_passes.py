"""Tests for feature pruning in passes over a large training set's blocks, and for work shared across folds."""

import numpy as np
from pyspark.sql.functions import expr

from tests.test_large_training_sets import make_feature_df, probabilities
from vulnlake.ml import binning, training_sets, tree_levels
from vulnlake.ml.classifiers import Learner


def test_boosting_prunes_unused_features_without_changing_predictions(
    spark, monkeypatch
):
    monkeypatch.setattr(training_sets, "MAX_DENSE_VALUES", 0)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 300)
    df = make_feature_df(spark, noise=3).withColumn("fold", expr("int(id % 3)"))
    folds = training_sets.build_training_sets(df, ["id"], [training_sets.NO_FOLD, 0, 2])
    learner = Learner(
        "boosting",
        {"maxIter": 2, "maxDepth": 3, "featureSubsetStrategy": "3"},
        "complement",
    )
    feature_counts = []

    def spy_only_inputs(blocks_df, is_needed):
        pruned_df = binning.only_inputs(blocks_df, is_needed)
        entries_per_feature = sum(
            np.diff(block.starts)
            for block in binning.read_blocks(pruned_df.toArrow().to_batches(7))
        )
        feature_counts.append(np.count_nonzero(entries_per_feature))
        return pruned_df

    monkeypatch.setattr(tree_levels, "only_inputs", spy_only_inputs)
    pruned_models = learner.fit_each(folds)
    monkeypatch.setattr(tree_levels, "only_inputs", lambda blocks_df, _: blocks_df)
    monkeypatch.setattr(tree_levels, "SUMS_PER_TABLE", 0)
    actual, expected = np.split(
        probabilities(df, *pruned_models, *learner.fit_each(folds)), 2
    )
    assert (
        (actual == expected).all()
        and feature_counts[0] == 3
        and max(feature_counts) < 42
    )
