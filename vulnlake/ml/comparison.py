"""Fit, score and cross-validate multiple learners on the same data."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit

from vulnlake.errors import InputError
from vulnlake.functions.columns import alias_columns, record
from vulnlake.ml import sparse_network
from vulnlake.ml.classifiers import Classifier, Learner, collect_used_terms
from vulnlake.ml.training_sets import Classes, TrainingSet
from vulnlake.operators import metrics
from vulnlake.session import checkpoint_to_shared_dir, run_concurrently

log = logging.getLogger(__name__)

# MLlib settings by model name that override a job's defaults.
Overrides = Mapping[str, Mapping[str, Any]]


def tuned(
    learners: Mapping[str, Learner], overrides: Overrides | None
) -> dict[str, Learner]:
    """Return the learners with the user's overrides applied."""
    overrides = overrides or {}
    unknown = sorted(set(overrides) - set(learners))
    if unknown:
        raise InputError(
            f"Settings for {', '.join(unknown)} match none of the models {', '.join(learners)}."
        )
    return {
        name: learner.tuned(overrides.get(name, {}))
        for name, learner in learners.items()
    }


def fit_all(
    training: TrainingSet, learners: Mapping[str, Learner]
) -> dict[str, Classifier]:
    """Fit the learners concurrently."""
    fit_tasks = [partial(learner.fit, training) for learner in learners.values()]
    return dict(zip(learners, run_concurrently(training.rows.sparkSession, *fit_tasks)))


def try_fit_all(
    training: TrainingSet, learners: Mapping[str, Learner]
) -> tuple[dict[str, Classifier], dict[str, str]]:
    """Return the fitted classifiers and an error message for each failed fit. Raise if all fits fail."""

    def try_fit(name: str) -> Classifier | Exception:
        try:
            return learners[name].fit(training)
        except Exception as error:
            log.error("Fitting %s failed: %s", name, error)
            return error

    results = run_concurrently(
        training.rows.sparkSession, *(partial(try_fit, name) for name in learners)
    )
    results_by_name = dict(zip(learners, results))
    classifiers = {
        name: result
        for name, result in results_by_name.items()
        if isinstance(result, Classifier)
    }
    if not classifiers:
        raise RuntimeError("No model could be fitted.") from results[0]
    return classifiers, {
        name: str(result)
        for name, result in results_by_name.items()
        if name not in classifiers
    }


def get_shared_classes(classifiers: Mapping[str, Classifier]) -> Classes:
    """Return the classes shared by classifiers fitted on the same training set."""
    return next(iter(classifiers.values())).classes


def _by_output_column(classifiers: Mapping[str, Classifier]) -> dict[str, Classifier]:
    """Key the classifiers by output column. Columns are numbered because model names may contain dots."""
    return {
        f"_probabilities_{index}": classifier
        for index, classifier in enumerate(classifiers.values())
    }


def _one_row_per_model(
    rows: DataFrame, classifiers: Mapping[str, Classifier], keep: Sequence[str]
) -> DataFrame:
    for output, classifier in _by_output_column(classifiers).items():
        if output not in rows.columns:
            rows = classifier.with_probabilities(rows, output)
    outputs = zip(classifiers, _by_output_column(classifiers))
    results = array(
        *(
            record(model=lit(name), probabilities=col(output))
            for name, output in outputs
        )
    )
    predicted = get_shared_classes(classifiers).most_probable(col("probabilities"))
    return rows.select(*keep, inline(results)).withColumn("predicted_label", predicted)


def score_all(
    rows: DataFrame, classifiers: Mapping[str, Classifier], keep: Sequence[str]
) -> DataFrame:
    """Score featurized rows, returning `probabilities` and `predicted_label` for each row and `model`."""
    for output, classifier in _by_output_column(classifiers).items():
        if (
            classifier.kind == "network"
            and classifier.models
            and classifier.inputs.terms
        ):
            probabilities = sparse_network.probabilities(
                *classifier.models, col("numeric"), col("terms")
            )
            rows = rows.withColumn(output, probabilities)
    return _one_row_per_model(
        next(iter(classifiers.values())).inputs.assemble_stored(rows), classifiers, keep
    )


def confusion_counts(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `score_all` output into a `rows` count per model, `true_label` and `predicted_label`."""
    return metrics.count_label_pairs(
        scored.withColumnRenamed("label", "true_label"), *group_cols
    )


def _held_out_confusion_counts(
    training: TrainingSet, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    held_out_df = training.held_out
    if training.blocks:
        held_out_df = training.inputs.assemble_stored(
            held_out_df, collect_used_terms(classifiers.values())
        )
    return checkpoint_to_shared_dir(
        confusion_counts(
            _one_row_per_model(held_out_df, classifiers, ["fold", "label"]), "fold"
        )
    )


def validate(training: TrainingSet, learners: Mapping[str, Learner]) -> DataFrame:
    """Fit the learners and return the `confusion_counts` of the held-out fold."""
    return _held_out_confusion_counts(training, fit_all(training, learners))


def fold_confusion_counts(
    folds: Sequence[TrainingSet],
    classifiers_by_model: Mapping[str, Sequence[Classifier]],
) -> DataFrame:
    """Return the `confusion_counts` of all held-out folds, given one classifier per model and fold."""
    per_fold = (
        dict(zip(classifiers_by_model, classifiers))
        for classifiers in zip(*classifiers_by_model.values())
    )
    count_tasks = [
        partial(_held_out_confusion_counts, fold, classifiers)
        for fold, classifiers in zip(folds, per_fold)
    ]
    return reduce(
        DataFrame.union, run_concurrently(folds[0].rows.sparkSession, *count_tasks)
    )


def cross_validate(
    folds: Sequence[TrainingSet], learners: Mapping[str, Learner]
) -> DataFrame:
    """Fit the learners on every fold concurrently and return the held-out `confusion_counts`."""
    fit_tasks = [partial(learner.fit_each, folds) for learner in learners.values()]
    return fold_confusion_counts(
        folds,
        dict(zip(learners, run_concurrently(folds[0].rows.sparkSession, *fit_tasks))),
    )


def compute_quality_metrics(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count, accuracy and support-weighted F1 per model from `confusion_counts` output."""
    aggregations = {
        "rows": F.sum("support"),
        "accuracy": metrics.support_weighted("recall"),
        "f1": metrics.support_weighted("f1"),
    }
    return (
        metrics.compute_class_metrics(counts, *group_cols)
        .groupBy("model", *group_cols)
        .agg(*alias_columns(aggregations))
    )


def compute_fold_metrics(counts: DataFrame, positive: Any) -> DataFrame:
    """Compute `rows`, TP/FP/TN/FN counts and positive-label `f1` per model and fold from `cross_validate` output."""
    is_positive = col("true_label") == positive
    is_predicted_positive = col("predicted_label") == positive
    outcomes = metrics.outcome_counts(
        is_positive, is_predicted_positive, weight=col("rows")
    )
    per_fold_df = counts.groupBy("model", "fold").agg(
        F.sum("rows").alias("rows"), *alias_columns(outcomes)
    )
    return per_fold_df.withColumn("f1", metrics.binary_metrics()["f1"])
