"""Train two-stage models on `code_samples` to detect vulnerable code and classify its weakness (CWE).

Most code is safe, so a single multiclass model would mostly predict the majority class. Stage one
uses gradient-boosted trees to separate vulnerable from safe code. Stage two is a random forest
trained on vulnerable snippets only to predict the weakness class.

Stage two trains on every class with balanced class weights. If hundreds of classes with one or two rows
would outweigh the common ones, set `min_class_share` to drop classes below that fraction of its training rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vulnlake.functions.taxonomy import is_cwe
from vulnlake.ml import comparison
from vulnlake.ml.classifiers import (
    WIDE_BOOSTING_SETTINGS,
    WIDE_TREE_SETTINGS,
    Classifier,
    Learner,
)
from vulnlake.ml.comparison import Overrides
from vulnlake.ml.featurizers import CodeRecipe
from vulnlake.ml.preparation import PreparedDataset, split_and_extract_features
from vulnlake.ml.saved_models import SavedModel, TwoStageModel, save_classifiers
from vulnlake.ml.tfidf import CHAR_NGRAMS, Analyzer
from vulnlake.ml.training_sets import NO_FOLD, TrainingSet, build_training_sets
from vulnlake.operators import metrics
from vulnlake.operators.counting import count_by
from vulnlake.operators.lookups import skew_safe_lookup_join
from vulnlake.operators.sampling import NUM_FOLDS
from vulnlake.plans.training.snippets import SNIPPET_KEYS, load_labelled_snippets
from vulnlake.session import checkpoint_to_shared_dir, run_concurrently
from vulnlake.sources.folders import Folder
from vulnlake.sources.workspace import Workspace

WINDOW_MODEL = "two_stage_training"
SEGMENT_MODEL = "segment_model_training"
FLAG_DETECTOR = "flag_detector"

WINDOW_RECIPE = CodeRecipe(["keywords"], CHAR_NGRAMS)
SEGMENT_RECIPE = CodeRecipe(["categories"], CHAR_NGRAMS)
FLAG_DETECTOR_RECIPE = CodeRecipe(["flags"], Analyzer("character", 1, 3))
DETECTOR_LEARNER = Learner(
    "boosting",
    {**WIDE_BOOSTING_SETTINGS, "maxIter": 12, "maxDepth": 4, "minInstancesPerNode": 5},
    "complement",
)
STAGE_LEARNERS = {
    "detector": DETECTOR_LEARNER,
    "weakness": Learner(
        "forest", {**WIDE_TREE_SETTINGS, "numTrees": 60, "maxDepth": 12}, "balanced"
    ),
}


def _has_known_weakness() -> Column:
    return col("label") & is_cwe(col("cwe_id"))


def _fit_detector(train_df: DataFrame, learner: Learner, folder: Folder) -> Classifier:
    """Fit stage one on the full training split and write its cross-validation report."""
    full_training_set, *folds = build_training_sets(
        train_df, SNIPPET_KEYS, held_out=[NO_FOLD, *range(NUM_FOLDS)]
    )
    detector, *fold_detectors = learner.fit_each([full_training_set, *folds])
    confusion_df = comparison.fold_confusion_counts(folds, {"detector": fold_detectors})
    folder.write_reports(
        cross_validation=comparison.compute_quality_metrics(confusion_df, "fold")
    )
    return detector


def _fit_weakness_classifier(
    train_df: DataFrame, learner: Learner, min_class_share: float, folder: Folder
) -> Classifier:
    """Fit stage two. If `min_class_share` is set, exclude and report the classes below it."""
    vulnerable_df = train_df.filter(_has_known_weakness()).withColumn(
        "label", col("cwe_id")
    )
    if min_class_share:
        class_counts_df = count_by(vulnerable_df, "label", name="train_rows")
        rare_classes_df = checkpoint_to_shared_dir(
            class_counts_df.filter(
                col("train_rows") < min_class_share * vulnerable_df.count()
            )
        )
        folder.write_reports(rare_classes=rare_classes_df)
        vulnerable_df = skew_safe_lookup_join(
            vulnerable_df, rare_classes_df, ["label"], "left_anti"
        )
    return learner.fit(TrainingSet.of(vulnerable_df, SNIPPET_KEYS))


def _score_and_report(df: DataFrame, model: TwoStageModel, folder: Folder) -> DataFrame:
    scored_df = folder.write_table("scores", model.score_stored(df))
    scored_df = scored_df.withColumn("predicted", col("probability") >= 0.5)
    detector_df = scored_df.select(
        lit("detector"),
        "split",
        col("label").cast("string"),
        col("predicted").cast("string"),
    )
    weakness_df = scored_df.filter(_has_known_weakness()).select(
        lit("weakness"), "split", "cwe_id", "top_cwe"
    )
    confusion_df = comparison.confusion_counts(
        detector_df.union(weakness_df).toDF(
            "model", "split", "label", "predicted_label"
        ),
        "split",
    )
    folder.write_reports(
        accuracy=comparison.compute_quality_metrics(confusion_df, "split"),
        per_class=metrics.compute_class_metrics(confusion_df, "split"),
    )
    return scored_df.withColumnsRenamed(
        {"label": "is_vulnerable", "top_cwe": "predicted_cwe"}
    ).select(
        "sample_id",
        "is_vulnerable",
        "cwe_id",
        "split",
        "probability",
        "predicted",
        "predicted_cwe",
        "cwe_confidence",
    )


def _train(
    workspace: Workspace,
    folder: Folder,
    recipe: CodeRecipe,
    settings: Overrides | None = None,
    min_class_share: float = 0.0,
) -> DataFrame:
    spark = workspace.spark
    learners = comparison.tuned(STAGE_LEARNERS, settings)
    features_df = split_and_extract_features(
        load_labelled_snippets(workspace), SNIPPET_KEYS, recipe, keep=["cwe_id"]
    )
    dataset = PreparedDataset.of(features_df, recipe)
    detector, weakness_classifier = run_concurrently(
        spark,
        lambda: _fit_detector(dataset.train, learners["detector"], folder),
        lambda: _fit_weakness_classifier(
            dataset.train, learners["weakness"], min_class_share, folder
        ),
    )
    model = TwoStageModel(dataset.featurizer, detector, weakness_classifier)
    scored_df, _ = run_concurrently(
        spark,
        lambda: _score_and_report(dataset.rows, model, folder),
        lambda: model.save(folder),
    )
    return scored_df


def _train_flag_detector(workspace: Workspace, folder: Folder) -> None:
    """Train the flag detector on the same rows as the two-stage models; the split depends only on labels and keys."""
    features_df = split_and_extract_features(
        load_labelled_snippets(workspace), SNIPPET_KEYS, FLAG_DETECTOR_RECIPE
    )
    dataset = PreparedDataset.of(features_df, FLAG_DETECTOR_RECIPE)
    classifiers = {
        "detector": DETECTOR_LEARNER.fit(TrainingSet.of(dataset.train, SNIPPET_KEYS))
    }
    dataset.featurizer.save(folder)
    save_classifiers(classifiers, folder)
    scored_df = comparison.score_all(dataset.rows, classifiers, ["label", "split"])
    folder.write_reports(
        accuracy=comparison.compute_quality_metrics(
            comparison.confusion_counts(scored_df, "split"), "split"
        )
    )


def _get_or_train_model_dir(workspace: Workspace, job: str) -> Folder:
    recipe = {WINDOW_MODEL: WINDOW_RECIPE, SEGMENT_MODEL: SEGMENT_RECIPE}[job]
    return workspace.saved(job, partial(_train, recipe=recipe))


def load_or_train_window_model(workspace: Workspace) -> TwoStageModel:
    """Load the latest `two_stage_training` model, training it first if none is saved."""
    return TwoStageModel.load(_get_or_train_model_dir(workspace, WINDOW_MODEL))


def load_window_scores(workspace: Workspace) -> DataFrame:
    """Load each snippet's label, split and scores for the model returned by `load_or_train_window_model`."""
    return _get_or_train_model_dir(workspace, WINDOW_MODEL).read_table("scores")


def load_or_train_segment_model(workspace: Workspace) -> TwoStageModel:
    """Load the latest `segment_model_training` model, training it first if none is saved."""
    return TwoStageModel.load(_get_or_train_model_dir(workspace, SEGMENT_MODEL))


def load_or_train_segment_classifier(workspace: Workspace) -> SavedModel:
    """Return only stage two of `load_or_train_segment_model`, for classifying the findings of any detector."""
    return SavedModel.load(
        _get_or_train_model_dir(workspace, SEGMENT_MODEL), "weakness"
    )


def load_or_train_flag_detector(workspace: Workspace) -> SavedModel:
    """Load the latest detector based on risk flags and character 1- to 3-grams, training it first if none is saved."""
    return SavedModel.load(workspace.saved(FLAG_DETECTOR, _train_flag_detector))


def two_stage_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Overrides | None = None,
    min_class_share: float = 0.0,
) -> DataFrame:
    """Train the detector and weakness classifier used by the window scans.

    The models use the features of `code_keyword_counts` and `code_char_tfidf`. A 20% test split,
    stratified by vulnerability label, is held out from all fitting.

    Output: both `models` with their scaling parameters and vocabulary; `accuracy` and `per_class` metrics
    for both stages on both splits; the detector's five-fold `cross_validation` report; the `scores` table.
    Result: one row per snippet, with the predictions of both stages.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with workspace.publish(WINDOW_MODEL) as folder:
        return _train(workspace, folder, WINDOW_RECIPE, settings, min_class_share)


def segment_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Overrides | None = None,
    min_class_share: float = 0.0,
) -> DataFrame:
    """Train the detector and weakness classifier used by `segment_model_scan`.

    The models use the features of `code_category_features`. These are mostly presence indicators
    rather than counts, which makes them robust to large differences in segment length.

    Output and result: same as `two_stage_training`.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with workspace.publish(SEGMENT_MODEL) as folder:
        return _train(workspace, folder, SEGMENT_RECIPE, settings, min_class_share)
