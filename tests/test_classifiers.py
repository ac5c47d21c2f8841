"""Test the classifier interface, cross-validation and Shapley values on small datasets with known results."""

from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, repeat, sha2

from vulnlake.errors import InputError
from vulnlake.ml import comparison
from vulnlake.ml.classifiers import Classifier, Learner, score
from vulnlake.ml.featurizers import CodeRecipe, Featurizer
from vulnlake.ml.shapley import TreeExplainer
from vulnlake.ml.tfidf import CHAR_NGRAMS
from vulnlake.ml.training_sets import (
    TrainingSet,
    checkpoint_deterministically,
    build_training_sets,
)
from vulnlake.sources.folders import Folder

LEARNERS = {
    "forest": Learner("forest", {"numTrees": 5, "maxDepth": 5}, "balanced"),
    "tree": Learner("tree", {"maxDepth": 6}),
    "boosting": Learner("boosting", {"maxIter": 3, "maxDepth": 3}, "complement"),
    "svm": Learner("svm", {"maxIter": 10, "regParam": 0.01}),
    "logistic": Learner("logistic", {"maxIter": 10}),
    "network": Learner("network", {"layers": [6], "maxIter": 30}),
}


def make_labelled_df(spark, points, labels):
    rows = [
        (row_id, row_id % 3, label, point)
        for row_id, (label, point) in enumerate(zip(labels, points.tolist()))
    ]
    return spark.createDataFrame(
        rows, "id bigint, fold int, label string, numeric array<double>"
    )


@pytest.fixture(scope="module")
def blobs(spark):
    points = np.repeat(4 * np.eye(3), 40, axis=0) + np.random.default_rng(0).normal(
        0, 0.5, (120, 3)
    )
    return checkpoint_deterministically(
        make_labelled_df(spark, points, "a" * 40 + "b" * 40 + "c" * 40),
        ["id"],
        count=120,
    )


@pytest.mark.parametrize("kind", LEARNERS)
def test_learner_fits_three_classes_and_reloads(spark, blobs, tmp_path, kind):
    model = LEARNERS[kind].fit(TrainingSet.of(blobs.filter("fold != 0"), ["id"]))
    folder = Folder(spark, str(tmp_path))
    model.save(folder)
    scored_df = score(
        blobs.filter("fold = 0"), {"first": model, "again": Classifier.load(folder)}
    )
    rows = scored_df.withColumn(
        "predicted", model.classes.most_probable(col("first"))
    ).collect()
    assert np.mean([row.predicted == row.label for row in rows]) >= 0.9
    assert all(
        row.first == row.again and sum(row.first) == pytest.approx(1) for row in rows
    )


def test_single_class_gets_probability_one_and_empty_training_set_raises(blobs):
    model = LEARNERS["boosting"].fit(
        TrainingSet.of(blobs.filter("label = 'b'"), ["id"])
    )
    predictions_df = score(blobs, {"p": model}).select(
        model.classes.most_probable(col("p")), "p"
    )
    assert predictions_df.distinct().collect() == [("b", [1.0])]
    with pytest.raises(InputError):
        TrainingSet.of(blobs.limit(0), ["id"])


def test_try_fit_all_collects_failures_and_fit_all_raises(blobs):
    learners = {
        "good": LEARNERS["tree"],
        "too_deep": LEARNERS["tree"].tuned({"maxDepth": 99}),
    }
    training_set = TrainingSet.of(blobs, ["id"])
    classifiers, failures = comparison.try_fit_all(training_set, learners)
    assert list(classifiers) == ["good"] and "maxDepth" in failures["too_deep"]
    with pytest.raises(IllegalArgumentException, match="maxDepth"):
        comparison.fit_all(training_set, learners)


def test_cross_validation_does_not_leak_held_out_fold(blobs):
    """Each fold has a unique label, so any correct prediction means the held-out fold leaked into training."""
    folds = build_training_sets(
        blobs.withColumn("fold", F.ascii("label")), ["id"], held_out=list(b"abc")
    )
    counts_df = comparison.cross_validate(folds, {"tree": LEARNERS["tree"]})
    assert comparison.compute_quality_metrics(counts_df).select(
        "rows", "accuracy"
    ).first() == (120, 0.0)


def test_feature_vector_contains_scaled_features_and_unmodified_weights_of_full_vocabulary(
    spark,
):
    code = concat(sha2((col("id") % 20).cast("string"), 256), repeat(lit(" x"), "id"))
    label = col("id") % 2
    recipe = CodeRecipe(["flags"], CHAR_NGRAMS)
    raw_features_df = recipe.measure(
        spark.range(60).withColumns({"code": code, "label": label})
    )
    featurizer = Featurizer.fit(raw_features_df, recipe)
    features_df = featurizer.finish(raw_features_df)
    vocab_size = len(featurizer.vocabulary.terms)
    vectors = {
        row.id: row.features.toArray()
        for row in TrainingSet.of(features_df, ["id"]).rows.collect()
    }
    assert vocab_size > 2000 and len(featurizer.input_names()) == 16 + vocab_size
    for row in features_df.collect():
        assert (
            vectors[row.id].tolist()
            == row.numeric
            + np.bincount(row.terms.ids, row.terms.weights, vocab_size).tolist()
        )


def expected_output(leaves, point, known):
    def leaf_probability(leaf):
        path = zip(leaf.features, leaf.lows, leaf.highs, leaf.shares)
        return np.prod(
            [
                low < point[f] <= high if f in known else fraction
                for f, low, high, fraction in path
            ]
        )

    return sum(leaf.value * leaf_probability(leaf) for leaf in leaves)


@pytest.mark.parametrize("kind", ["tree", "forest", "boosting"])
def test_shapley_values_match_brute_force_sum_over_coalitions(spark, tmp_path, kind):
    points = np.random.default_rng(1).normal(size=(300, 4))
    df = make_labelled_df(
        spark,
        points,
        np.where(points[:, 0] * points[:, 1] + points[:, 2] > 0, "yes", "no").tolist(),
    )
    model = LEARNERS[kind].fit(TrainingSet.of(df, ["id"]))
    folder = Folder(spark, str(tmp_path))
    model.save(folder)
    explainer = TreeExplainer.load(model, folder)
    for point, actual in zip(points[:3], explainer.values(points[:3])):
        output = partial(expected_output, explainer.leaves, point)
        for feature in range(4):
            coalitions = [
                set(known)
                for size in range(4)
                for known in combinations({0, 1, 2, 3} - {feature}, size)
            ]
            gains = [
                (output(known | {feature}) - output(known)) / (4 * comb(3, len(known)))
                for known in coalitions
            ]
            assert actual[feature] == pytest.approx(sum(gains), abs=1e-12)
