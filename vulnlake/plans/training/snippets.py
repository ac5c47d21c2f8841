"""Train vulnerability detectors on the labelled, non-empty snippets in `code_samples`."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial, reduce
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, stddev_pop

from vulnlake.functions.text import has_content
from vulnlake.ml import comparison
from vulnlake.ml.classifiers import (
    WIDE_BOOSTING_SETTINGS,
    WIDE_TREE_SETTINGS,
    Classifier,
    Learner,
)
from vulnlake.ml.comparison import Overrides
from vulnlake.ml.featurizers import CodeRecipe, Featurizer
from vulnlake.ml.preparation import (
    PreparedDataset,
    filter_split,
    split_and_extract_features,
)
from vulnlake.ml.saved_models import SavedModel, save_classifiers
from vulnlake.ml.tfidf import CHAR_NGRAMS_IN_WORDS
from vulnlake.ml.training_sets import NO_FOLD, TrainingSet, build_training_sets
from vulnlake.operators import metrics
from vulnlake.operators.sampling import NUM_FOLDS, TEST
from vulnlake.session import checkpoint_to_shared_dir, run_concurrently
from vulnlake.sources.folders import Folder
from vulnlake.sources.workspace import Workspace

SNIPPET_MODELS_JOB = "snippet_model_comparison"
SNIPPET_KEYS = ["sample_id"]

FLAG_RECIPE = CodeRecipe(["flags"], CHAR_NGRAMS_IN_WORDS)
SNIPPET_LEARNERS = {
    "random_forest": Learner(
        "forest", {**WIDE_TREE_SETTINGS, "numTrees": 50, "maxDepth": 10}
    ),
    "decision_tree": Learner(
        "tree", {**WIDE_TREE_SETTINGS, "maxDepth": 10, "minInstancesPerNode": 5}
    ),
    "gradient_boosting": Learner(
        "boosting",
        {
            **WIDE_BOOSTING_SETTINGS,
            "maxIter": 16,
            "maxDepth": 4,
            "minInstancesPerNode": 5,
        },
    ),
    "svm": Learner("svm", {"maxIter": 25, "regParam": 0.5}),
    "neural_network": Learner("network", {"layers": [32, 16], "maxIter": 40}),
}
DEFAULT_GRID = {"numTrees": (15, 40), "maxDepth": (4, 8)}
GRID_LEARNER = Learner(
    "forest",
    {**WIDE_TREE_SETTINGS, "minInstancesPerNode": 3, "featureSubsetStrategy": "0.05"},
    "balanced",
)


def load_labelled_snippets(workspace: Workspace) -> DataFrame:
    """Load the labelled, non-empty snippets. `label` is true for vulnerable code."""
    samples_df = workspace.table("code_samples").withColumnRenamed(
        "is_vulnerable", "label"
    )
    return samples_df.filter(has_content(col("code")) & col("label").isNotNull())


def _score_and_report(
    df: DataFrame, classifiers: Mapping[str, Classifier], folder: Folder
) -> DataFrame:
    score = comparison.get_shared_classes(classifiers).probability_of(
        True, col("probabilities")
    )
    scored_df = checkpoint_to_shared_dir(
        comparison.score_all(df, classifiers, ["sample_id", "label", "split"]).select(
            "model",
            "sample_id",
            col("label").alias("positive"),
            "split",
            score.alias("score"),
        )
    )
    predicted = col("score") > 0.5
    leaderboard_df = checkpoint_to_shared_dir(
        metrics.build_leaderboard(
            metrics.count_by_score(filter_split(scored_df, TEST)), predicted
        )
    )
    folder.write_reports(test_quality=leaderboard_df)
    return scored_df.join(broadcast(leaderboard_df), "model", "left").select(
        "model",
        "sample_id",
        col("positive").alias("is_vulnerable"),
        "split",
        col("score").alias("probability"),
        predicted.alias("predicted"),
        col("roc_auc").alias("test_auc"),
    )


def _train_detectors(
    workspace: Workspace, folder: Folder, settings: Overrides | None = None
) -> DataFrame:
    learners = comparison.tuned(SNIPPET_LEARNERS, settings)
    dataset = PreparedDataset.of(
        split_and_extract_features(
            load_labelled_snippets(workspace), SNIPPET_KEYS, FLAG_RECIPE
        ),
        FLAG_RECIPE,
    )
    dataset.featurizer.save(folder)
    classifiers = comparison.fit_all(
        TrainingSet.of(dataset.train, SNIPPET_KEYS), learners
    )
    scored_df, _ = run_concurrently(
        workspace.spark,
        lambda: _score_and_report(dataset.rows, classifiers, folder),
        lambda: save_classifiers(classifiers, folder),
    )
    return scored_df


def load_or_train_snippet_detector(workspace: Workspace, name: str) -> SavedModel:
    """Load the latest snippet detector with the given name, training all detectors first if none are saved."""
    return SavedModel.load(workspace.saved(SNIPPET_MODELS_JOB, _train_detectors), name)


def snippet_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Overrides | None = None,
) -> DataFrame:
    """Train five types of detector on the same snippets so that scans can choose among them.

    The models use the features of `code_flag_features` and `code_word_char_tfidf`. A 20% test split,
    stratified by label, is held out from all fitting.

    Output: all `models` with their scaling parameters and vocabulary; `test_quality` per model.
    Result: one row per model and snippet, with the model's ROC AUC on the test split.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with workspace.publish(SNIPPET_MODELS_JOB) as folder:
        return _train_detectors(workspace, folder, settings)


def _build_grid_learners(grid: Mapping[str, Sequence[Any]]) -> dict[str, Learner]:
    combinations = [dict(zip(grid, values)) for values in product(*grid.values())]
    return {
        ", ".join(
            f"{name}={value}" for name, value in settings.items()
        ): GRID_LEARNER.tuned(settings)
        for settings in combinations
    }


def _refit_excluding_fold(
    fold: int, features_df: DataFrame
) -> tuple[Featurizer, TrainingSet]:
    featurizer = Featurizer.fit(features_df.filter(col("fold") != fold), FLAG_RECIPE)
    (training_set,) = build_training_sets(
        featurizer.finish(features_df), SNIPPET_KEYS, held_out=[fold]
    )
    return featurizer, training_set


def _cross_validate_grid(
    features_df: DataFrame, learners: Mapping[str, Learner]
) -> DataFrame:
    # Each fold has its own TF-IDF weights. Validate large folds under a lock so that only one is cached at a time.
    cache_lock = threading.Lock()

    def validate_fold(fold: int) -> DataFrame:
        _, training_set = _refit_excluding_fold(fold, features_df)
        with cache_lock if training_set.blocks else nullcontext():
            return comparison.validate(training_set, learners)

    fold_counts = run_concurrently(
        features_df.sparkSession,
        *(partial(validate_fold, fold) for fold in range(NUM_FOLDS)),
    )
    # Sum in fold order so that settings with identical scores get exactly the same floating-point mean.
    ordered_window = Window.partitionBy("model").orderBy("fold")
    all_folds_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return comparison.compute_fold_metrics(
        reduce(DataFrame.union, fold_counts), positive=True
    ).select(
        col("model").alias("setting"),
        "fold",
        F.sum("rows").over(all_folds_window).alias("samples"),
        *metrics.OUTCOMES,
        "f1",
        avg("f1").over(all_folds_window).alias("mean_f1"),
        stddev_pop("f1").over(all_folds_window).alias("std_f1"),
    )


def detector_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grid: Mapping[str, Sequence[Any]] = DEFAULT_GRID,
) -> DataFrame:
    """Run a cross-validated grid search for a random forest detector and save the best model.

    `grid` maps MLlib random forest parameters to candidate values. Scaling and vocabulary are
    refitted for each fold to prevent data leakage from the validation fold.

    Output: the model with the best mean F1, refitted on all snippets; `best.json`.
    Result: one row per parameter combination and fold.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    learners = _build_grid_learners(grid)
    features_df = split_and_extract_features(
        load_labelled_snippets(workspace), SNIPPET_KEYS, FLAG_RECIPE, test_share=0.0
    )
    cv_results_df, (featurizer, full_training_set) = run_concurrently(
        spark,
        lambda: checkpoint_to_shared_dir(_cross_validate_grid(features_df, learners)),
        lambda: _refit_excluding_fold(NO_FOLD, features_df),
    )
    best = (
        cv_results_df.orderBy(desc("mean_f1"), "setting")
        .select("setting", "mean_f1", "std_f1")
        .first()
    )
    with workspace.publish("detector_grid_search") as folder:
        featurizer.save(folder)
        save_classifiers(
            {"detector": learners[best.setting].fit(full_training_set)}, folder
        )
        folder.write_document("best.json", best.asDict())
    return cv_results_df.withColumn("is_best", col("setting") == best.setting)
