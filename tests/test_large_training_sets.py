"""Tests comparing models trained on sparse blocks with MLlib models trained on the same data."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator
from pyspark.sql.functions import avg, col, expr

from vulnlake.ml import sparse_network, sparse_trees, training_sets
from vulnlake.ml.classifiers import Classifier, Learner, score
from vulnlake.ml.saved_models import TwoStageModel
from vulnlake.ml.shapley import TreeExplainer
from vulnlake.ml.sparse_forest import SparseForest
from vulnlake.ml.training_sets import TrainingSet
from vulnlake.sources.folders import Folder

SCHEMA = "id bigint, label int, numeric array<double>, terms struct<ids: array<int>, weights: array<double>>"


def make_feature_df(spark, classes=2, width=40, count=900, noise=0.3):
    """Build a DataFrame whose label depends on one numeric feature, two term weights and Gaussian noise."""
    rng = np.random.default_rng(0)
    numeric = np.column_stack(
        [rng.normal(size=count), np.where(rng.random(count) < 0.2, -2.0, 0.5)]
    )
    terms = rng.random((count, 40)) * (rng.random((count, 40)) < 0.3)
    signal = (
        numeric[:, 0] + 3 * terms[:, 3] - 3 * terms[:, 17] + rng.normal(0, noise, count)
    )
    labels = signal.argsort().argsort() * classes // count
    rows = [
        (
            i,
            int(labels[i]),
            numeric[i].tolist(),
            (np.flatnonzero(weights).tolist(), weights[weights > 0].tolist()),
        )
        for i, weights in enumerate(terms)
    ]
    return (
        spark.createDataFrame(rows, SCHEMA)
        .withMetadata("terms", {"width": width})
        .coalesce(2)
        .localCheckpoint()
    )


def make_large_training_set(df, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(training_sets, "MAX_DENSE_VALUES", 0)
        return TrainingSet.of(df, ["id"])


def probabilities(df, *classifiers):
    classifiers_by_column = {
        f"p{index}": classifier for index, classifier in enumerate(classifiers)
    }
    return np.array(
        score(df, classifiers_by_column)
        .orderBy("id")
        .select(*classifiers_by_column)
        .collect()
    ).transpose(1, 0, 2)


def accuracy(df, classifier):
    is_correct = classifier.classes.most_probable(col("p")) == col("label")
    return score(df, {"p": classifier}).agg(avg(is_correct.cast("int"))).first()[0]


@pytest.mark.parametrize(
    "learner",
    [
        Learner(
            "forest",
            {
                "numTrees": 9,
                "maxDepth": 4,
                "featureSubsetStrategy": "0.7",
                "maxBins": 8,
            },
        ),
        Learner(
            "boosting",
            {"maxIter": 3, "maxDepth": 3, "subsamplingRate": 0.8, "maxBins": 8},
        ),
        Learner("network", {"layers": [3], "maxIter": 12}),
    ],
    ids=lambda learner: learner.kind,
)
def test_wide_training_set_uses_sparse_fit_and_model_reloads(
    spark, tmp_path, monkeypatch, learner
):
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("The rows went to a dense fit.")
    )
    df = make_feature_df(spark, width=10_000, count=5100)
    folder = Folder(spark, str(tmp_path))
    learner.fit(TrainingSet.of(df, ["id"])).save(folder)
    assert accuracy(df, Classifier.load(folder)) > 0.8


@pytest.mark.parametrize(
    ("classes", "learner"),
    [
        (2, Learner("tree", {"maxDepth": 5, "minInfoGain": 0.01})),
        (
            7,
            Learner(
                "tree",
                {"maxDepth": 4, "maxBins": 11, "minWeightFractionPerNode": 0.06},
                "balanced",
            ),
        ),
        (
            3,
            Learner(
                "forest",
                {
                    "numTrees": 2,
                    "maxDepth": 3,
                    "bootstrap": False,
                    "featureSubsetStrategy": "all",
                },
            ),
        ),
        (
            2,
            Learner(
                "boosting",
                {"maxIter": 3, "maxDepth": 2, "stepSize": 0.25},
                "complement",
            ),
        ),
        (3, Learner("boosting", {"maxIter": 2, "maxDepth": 2})),
    ],
)
def test_sparse_trees_match_mllib_without_random_sampling(
    spark, monkeypatch, classes, learner
):
    df = make_feature_df(spark, classes).filter("label > 0 OR id > 300")
    learner = learner.tuned({"minInstancesPerNode": 25})
    dense = learner.fit(TrainingSet.of(df, ["id"]))
    sparse = learner.fit(make_large_training_set(df, monkeypatch))
    expected, actual = probabilities(df, dense, sparse)
    assert actual == pytest.approx(expected, abs=1e-6)
    for sparse_model, dense_model in zip(sparse.models, dense.models, strict=True):
        assert sparse_model.featureImportances.toArray() == pytest.approx(
            dense_model.featureImportances.toArray(), abs=1e-6
        )


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_subsampled_trees_are_independent_of_partitioning_and_support_shap(
    spark, tmp_path, monkeypatch, kind
):
    size_params = {"numTrees" if kind == "forest" else "maxIter": 2}
    learner = Learner(
        kind,
        {
            **size_params,
            "maxDepth": 2,
            "subsamplingRate": 0.7,
            "featureSubsetStrategy": "0.5",
        },
    )
    df = make_feature_df(spark)
    folder = Folder(spark, str(tmp_path))
    models = [
        learner.fit(make_large_training_set(train_df, monkeypatch))
        for train_df in (df, df.repartition(3).localCheckpoint())
    ]
    probs, repartitioned_probs = probabilities(df, *models)
    assert (probs == repartitioned_probs).all()
    models[0].save(folder)
    explainer = TreeExplainer.load(models[0], folder)
    inputs = np.array(
        [
            row.features.toArray()
            for row in models[0].inputs.assemble(df).orderBy("id").collect()
        ]
    )
    expected = probs[:, 1] if kind == "forest" else np.log(probs[:, 1] / probs[:, 0])
    assert explainer.base_value() + explainer.values(inputs).sum(
        axis=1
    ) == pytest.approx(expected)


def test_sparse_network_accuracy_is_comparable_to_mllib(spark, monkeypatch):
    monkeypatch.setattr(sparse_network, "SUMMED_FROM_ROWS", 0)
    monkeypatch.setattr(sparse_network, "SUMMING_TASKS", 3)
    df = make_feature_df(spark, classes=3)
    learner = Learner("network", {"layers": [8, 6], "maxIter": 20})
    dense = learner.fit(TrainingSet.of(df, ["id"]))
    sparse = learner.fit(make_large_training_set(df, monkeypatch))
    assert accuracy(df, sparse) > accuracy(df, dense) - 0.03


def test_training_set_without_terms_uses_mllib_regardless_of_size(spark, monkeypatch):
    df = make_feature_df(spark)
    assert (
        make_large_training_set(df, monkeypatch).blocks
        and not make_large_training_set(df.drop("terms"), monkeypatch).blocks
    )


def test_honours_other_mllib_params_and_rejects_invalid_values(spark, monkeypatch):
    training_set = make_large_training_set(make_feature_df(spark), monkeypatch)
    assert (
        Learner("tree", {"impurity": "entropy", "maxDepth": 1})
        .fit(training_set)
        .models[0]
        .getImpurity()
        == "entropy"
    )
    with pytest.raises(IllegalArgumentException, match="maxDepth"):
        Learner("tree", {"maxDepth": 99}).fit(training_set)


def test_many_class_forest_stores_no_zeros_and_matches_mllib(
    spark, tmp_path, monkeypatch
):
    no_sampling_params = {"bootstrap": False, "featureSubsetStrategy": "all"}
    learner = Learner(
        "forest",
        {**no_sampling_params, "numTrees": 2, "maxDepth": 3, "minInstancesPerNode": 25},
        "balanced",
    )
    df = make_feature_df(spark, classes=60).filter("id % 7 > 0")
    folder = Folder(spark, str(tmp_path))
    dense = learner.fit(TrainingSet.of(df, ["id"]))
    sparse = learner.fit(make_large_training_set(df, monkeypatch))
    sparse.save(folder)
    all_terms_expr = (
        "named_struct('ids', sequence(0, 39), 'weights', array_repeat(0.5D, 40))"
    )
    df = df.withColumn("terms", expr(f"if(id % 5 = 0, {all_terms_expr}, terms)"))
    expected, actual, reloaded = probabilities(
        df, dense, sparse, Classifier.load(folder)
    )
    assert actual == pytest.approx(expected, abs=1e-9) and (actual == reloaded).all()
    assert sparse.models[0].shares.all()


def run_shared_and_separate_fits(
    spark, monkeypatch, learner, classes, module, pass_fn_name
):
    """Fit the folds on shared blocks and separately on each fold's training rows.

    Return the shared-fit probabilities, the separate-fit probabilities and the number of fits in each shared pass.
    """
    df = make_feature_df(spark, classes).withColumn("fold", expr("int(id % 3)"))
    held_out = [training_sets.NO_FOLD, 0, 2]
    separate_models = [
        learner.fit(
            make_large_training_set(df.filter(col("fold") != fold), monkeypatch)
        )
        for fold in held_out
    ]
    fits_per_pass = []
    pass_fn = getattr(module, pass_fn_name)
    monkeypatch.setattr(
        module,
        pass_fn_name,
        lambda *args: fits_per_pass.append(len(args[-1])) or pass_fn(*args),
    )
    monkeypatch.setattr(training_sets, "MAX_DENSE_VALUES", 0)
    shared_models = learner.fit_each(
        training_sets.build_training_sets(df, ["id"], held_out)
    )
    return (
        *np.split(probabilities(df, *shared_models, *separate_models), 2),
        fits_per_pass,
    )


@pytest.mark.parametrize(
    ("classes", "learner"),
    [
        (
            3,
            Learner(
                "forest", {"numTrees": 2, "maxDepth": 4, "maxBins": 120}, "balanced"
            ),
        ),
        (
            2,
            Learner(
                "boosting",
                {"maxIter": 2, "maxDepth": 2, "maxBins": 8, "subsamplingRate": 0.8},
                "complement",
            ),
        ),
    ],
)
def test_tree_folds_share_data_passes_and_match_separate_fits(
    spark, monkeypatch, classes, learner
):
    shared, separate, fits_per_pass = run_shared_and_separate_fits(
        spark, monkeypatch, learner, classes, sparse_trees, "decide"
    )
    assert (shared == separate).all() and fits_per_pass == [3] * 4


def test_network_folds_share_data_passes_and_match_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(sparse_network, "BLOCK_ROWS", 50)
    learner = Learner("network", {"layers": [3], "maxIter": 2})
    shared, separate, fits_per_pass = run_shared_and_separate_fits(
        spark, monkeypatch, learner, 2, sparse_network, "_mean_losses"
    )
    assert shared == pytest.approx(separate, abs=1e-9) and fits_per_pass[:3] == [3] * 3


def test_stage_two_classifies_positives_without_returning_per_class_probabilities(
    spark, monkeypatch
):
    df = make_feature_df(spark, classes=60)
    detector = Learner("tree", {"maxDepth": 1}).fit(
        TrainingSet.of(df.withColumn("label", df.label > 30), ["id"])
    )
    cwe_classifier = Learner("forest", {"numTrees": 3, "maxDepth": 2}).fit(
        make_large_training_set(df, monkeypatch)
    )
    (class_probs,) = probabilities(df, cwe_classifier)
    monkeypatch.delattr(SparseForest, "probabilities")
    scored = (
        TwoStageModel(None, detector, cwe_classifier)
        .score_featurised(df, 0.5, col("id") > 600)
        .collect()
    )
    predictions = {row.id: (row.top_cwe, row.cwe_confidence) for row in scored}
    positive_ids = {row.id for row in scored if row.id > 600 and row.probability >= 0.5}
    assert 0 < len(positive_ids) < 299
    assert predictions == {
        i: (probs.argmax(), probs.max()) if i in positive_ids else (None, None)
        for i, probs in enumerate(class_probs)
    }


def test_histogram_shuffle_files_are_removed_after_each_tree_level(spark, monkeypatch):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    leaked_files = []
    original_decide = sparse_trees.decide

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    def spy_decide(blocks, levels):
        files_before = list_shuffle_files()
        decisions = original_decide(blocks, levels)
        leaked_files.append(list_shuffle_files() - files_before)
        return decisions

    monkeypatch.setattr(sparse_trees, "decide", spy_decide)
    Learner("tree", {"maxDepth": 2}).fit(
        make_large_training_set(make_feature_df(spark), monkeypatch)
    )
    assert leaked_files == [set(), set()]
