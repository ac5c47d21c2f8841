"""Common multiclass interface for MLlib classifiers that outputs one probability per class."""

from __future__ import annotations

import threading
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from typing import Any, Literal

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml import classification as mllib
from pyspark.ml.feature import Interaction
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    exp,
    explode,
    get,
    greatest,
    lit,
    sequence,
    transform,
    when,
    zip_with,
)

from vulnlake.functions.arrays import array_sum
from vulnlake.functions.columns import complex_literal, let
from vulnlake.ml import dense_network, sparse_network, sparse_trees
from vulnlake.ml.row_blocks import TrainingSubset
from vulnlake.ml.sparse_forest import SparseForest
from vulnlake.ml.training_sets import (
    Classes,
    ModelInputs,
    TrainingSet,
    checkpoint_deterministically,
    nominal,
)
from vulnlake.operators.sampling import SEED
from vulnlake.session import GroupLock, run_concurrently, use_small_arrow_batches
from vulnlake.sources.folders import Folder

# MLlib estimator and model classes for each learner kind.
ALGORITHMS = {
    "forest": (mllib.RandomForestClassifier, mllib.RandomForestClassificationModel),
    "tree": (mllib.DecisionTreeClassifier, mllib.DecisionTreeClassificationModel),
    "boosting": (mllib.GBTClassifier, mllib.GBTClassificationModel),
    "svm": (mllib.LinearSVC, mllib.LinearSVCModel),
    "logistic": (mllib.LogisticRegression, mllib.LogisticRegressionModel),
    "network": (
        mllib.MultilayerPerceptronClassifier,
        mllib.MultilayerPerceptronClassificationModel,
    ),
}
_TREE_KINDS = ("forest", "tree", "boosting")
# Learner kinds whose features MLlib densifies, mapped to the settings supported when training on row blocks instead.
_BLOCK_SETTINGS = {
    **dict.fromkeys(_TREE_KINDS, sparse_trees.SETTINGS),
    "network": sparse_network.SUPPORTED_SETTINGS,
}
# Below this row count, a network's training passes are too short to justify the Python worker overhead.
DENSE_NETWORK_FROM_ROWS = 25_000
# Limit concurrent fits, because each one caches its own copy of the training data.
_FIT_SEMAPHORE = threading.Semaphore(8)
_CACHE_LOCK = GroupLock()
# Trees store statistics per node, feature and bin. These settings limit their memory use with thousands of terms.
WIDE_TREE_SETTINGS = {"maxBins": 16, "maxMemoryInMB": 32}
WIDE_BOOSTING_SETTINGS = {
    **WIDE_TREE_SETTINGS,
    "featureSubsetStrategy": "0.1",
    "stepSize": 0.25,
}


@contextmanager
def _acquire_cache_slot(training: TrainingSet, form: Hashable) -> Iterator[None]:
    """Block until a fit may cache the training data in the representation identified by `form`.

    A large training set is cached in one representation at a time, which bounds executor memory. It also leaves all
    cores free, so the cache is spread evenly and executors avoid fetching remote partitions on every pass.
    """
    with _CACHE_LOCK.of(
        (training.blocks, form) if training.is_heavy else None
    ), _FIT_SEMAPHORE:
        yield


def _with_bias(features: Column) -> Column:
    return array_append(vector_to_array(features), 1.0)


def _expand_one_vs_rest(training: TrainingSet) -> DataFrame:
    """Combine all one-vs-rest problems of a linear model into a single binary problem.

    Each row is repeated per `candidate` class, with its features placed in that class's block of a
    sparse vector. The blocks share no weights, so a single fit solves all the problems.
    """
    num_classes = len(training.classes.labels)
    candidate = col("candidate")
    # `Interaction` requires attribute metadata on vectors; an empty list marks all attributes as numeric.
    numeric_metadata = {"ml_attr": {"num_attrs": training.inputs.size + 1, "attrs": {}}}
    exploded_df = training.rows.withColumn(
        "candidate", explode(sequence(lit(0), lit(num_classes - 1)))
    ).select(
        "target",
        nominal(candidate, "candidate", num_classes),
        array_to_vector(_with_bias(col("features"))).alias(
            "block", metadata=numeric_metadata
        ),
    )
    return Interaction(
        inputCols=["candidate", "block"], outputCol="features"
    ).transform(exploded_df)


@dataclass(frozen=True)
class Learner:
    """A classification algorithm and its hyperparameters.

    Attributes:
        kind: A key of `ALGORITHMS`.
        settings: MLlib estimator parameters. For a network, `layers` lists only the hidden layers.
        weighting: 'balanced' gives every class the same total weight; 'complement' weights each row
            by the fraction of rows in the other classes.
    """

    kind: str
    settings: Mapping[str, Any] = field(default_factory=dict)
    weighting: Literal["balanced", "complement"] | None = None

    def tuned(self, settings: Mapping[str, Any]) -> Learner:
        """Return a copy of this learner with the given settings overridden."""
        return replace(self, settings={**self.settings, **settings})

    def _class_weights(self, class_counts: list[int]) -> list[float]:
        total_rows = sum(class_counts)
        if self.weighting == "balanced":
            return [
                total_rows / (len(class_counts) * max(count, 1))
                for count in class_counts
            ]
        return [(total_rows - count) / total_rows for count in class_counts]

    def _estimator(self, training: TrainingSet, num_classes: int) -> Estimator:
        estimator = ALGORITHMS[self.kind][0](**self.settings)
        if estimator.hasParam("seed"):
            estimator.setSeed(self.settings.get("seed", SEED))
        if self.kind == "network":
            estimator.setLayers(
                [training.inputs.size, *self.settings["layers"], num_classes]
            )
        if self.weighting:
            estimator.setWeightCol("weight")
        return estimator

    def _takes_blocks(self, training: TrainingSet) -> bool:
        return (
            bool(training.blocks)
            and self.kind in _BLOCK_SETTINGS
            and {*self.settings} <= _BLOCK_SETTINGS[self.kind]
        )

    def _subset(self, training: TrainingSet) -> TrainingSubset:
        weights = (
            self._class_weights(training.class_rows)
            if self.weighting
            else [1.0] * len(training.class_rows)
        )
        return TrainingSubset(
            training.held_out_fold, tuple(training.class_rows), tuple(weights)
        )

    def _fit_on_blocks(
        self, folds: Sequence[TrainingSet]
    ) -> list[list[Model | SparseForest]]:
        training = folds[0]
        num_classes = len(folds[0].classes.labels)
        subsets = list(map(self._subset, folds))
        # copy() transfers the settings to MLlib, which rejects out-of-range values.
        param_map = self._estimator(training, num_classes).copy().extractParamMap()
        settings = {
            key.name: value
            for key, value in param_map.items()
            if key.name in _BLOCK_SETTINGS[self.kind]
        }
        with _acquire_cache_slot(
            training, "values" if self.kind == "network" else "bins"
        ):
            if self.kind == "network":
                return [
                    [model]
                    for model in sparse_network.fit(settings, training.blocks, subsets)
                ]
            return sparse_trees.fit(self.kind, settings, training.blocks, subsets)

    def _takes_dense_passes(self, training: TrainingSet) -> bool:
        is_large = (
            training.all_folds is not None
            and sum(training.class_rows) >= DENSE_NETWORK_FROM_ROWS
        )
        return (
            is_large
            and self.kind == "network"
            and {*self.settings} <= sparse_network.SUPPORTED_SETTINGS
        )

    def _fit_in_dense_passes(self, folds: Sequence[TrainingSet]) -> list[list[Model]]:
        training = folds[0]
        held_out = [fold.held_out_fold for fold in folds]
        estimator = self._estimator(training, len(training.classes.labels))
        with _acquire_cache_slot(training, estimator.uid):
            return [
                [model]
                for model in dense_network.fit(estimator, training.all_folds, held_out)
            ]

    def _fit_model(
        self, training: TrainingSet, label: Column, num_classes: int
    ) -> Model:
        estimator = self._estimator(training, num_classes)
        columns = [col("features"), nominal(label, "label", num_classes)]
        if self.weighting:
            weights = complex_literal(
                self._class_weights(training.class_rows), "array<double>"
            )
            columns.append(get(weights, "target").alias("weight"))
        with _acquire_cache_slot(training, estimator.uid):
            return estimator.fit(training.rows.select(*columns))

    def _fit_models(self, training: TrainingSet) -> list[Model | SparseForest]:
        """Fit the underlying models. MLlib's boosting and SVM are binary only, so multiclass uses one-vs-rest."""
        num_classes = len(training.classes.labels)
        target = col("target")
        if self._takes_blocks(training):
            return self._fit_on_blocks([training])[0]
        if self._takes_dense_passes(training):
            return self._fit_in_dense_passes([training])[0]
        if training.blocks and self.kind in _BLOCK_SETTINGS:
            checkpointed_df = checkpoint_deterministically(
                training.rows,
                training.blocks.keys,
                sum(training.class_rows),
                training.inputs.size,
            )
            training = replace(training, rows=checkpointed_df)
        if num_classes > 2 and self.kind == "svm":
            expanded_training = replace(training, rows=_expand_one_vs_rest(training))
            return [self._fit_model(expanded_training, target == col("candidate"), 2)]
        if num_classes > 2 and self.kind == "boosting":
            fit_tasks = [
                partial(self._fit_model, training, target == index, 2)
                for index in range(num_classes)
            ]
            return run_concurrently(training.rows.sparkSession, *fit_tasks)
        return [self._fit_model(training, target, num_classes)]

    def _classifier(
        self, training: TrainingSet, models: list[Model | SparseForest]
    ) -> Classifier:
        counts = (
            training.class_rows
            if any(training.class_rows)
            else [1] * len(training.class_rows)
        )
        return Classifier(
            self.kind,
            training.inputs,
            training.classes,
            [n / sum(counts) for n in counts],
            models,
        )

    def fit(self, training: TrainingSet) -> Classifier:
        """Fit a classifier. No model is trained if the training set has a single class or no features."""
        return self._classifier(
            training, self._fit_models(training) if training.can_be_learned else []
        )

    def fit_each(self, folds: Sequence[TrainingSet]) -> list[Classifier]:
        """Fit one classifier per fold. Large folds backed by the same data share each training pass."""
        first = folds[0]
        if self._takes_blocks(first) and all(
            fold.blocks is first.blocks and fold.can_be_learned for fold in folds
        ):
            return list(map(self._classifier, folds, self._fit_on_blocks(folds)))
        can_share_passes = all(
            fold.all_folds is first.all_folds and fold.can_be_learned for fold in folds
        )
        if self._takes_dense_passes(first) and can_share_passes:
            return list(map(self._classifier, folds, self._fit_in_dense_passes(folds)))
        return run_concurrently(
            first.rows.sparkSession, *(partial(self.fit, fold) for fold in folds)
        )


def _margins_to_probabilities(margins: Column) -> Column:
    """Map SVM margins through a sigmoid, since SVMs output no probabilities. A margin of 1 maps to about 0.88."""
    return transform(margins, lambda margin: 1 / (1 + exp(-2 * margin)))


def _normalize_probabilities(probabilities: Column) -> Column:
    """Normalize one-vs-rest probabilities to sum to 1."""
    clipped = transform(probabilities, lambda p: greatest(p, lit(1e-300)))
    return let(
        clipped,
        lambda probs: let(
            array_sum(probs), lambda total: transform(probs, lambda p: p / total)
        ),
    )


def _with_output(
    rows: DataFrame, model: Model, param_name: str, output: str
) -> DataFrame:
    """Add one of the model's vector outputs as an array column, without computing the others."""
    output_params = [
        name
        for name in ("predictionCol", "rawPredictionCol", "probabilityCol")
        if model.hasParam(name)
    ]
    scored_df = model.transform(
        rows,
        {
            model.getParam(name): output if name == param_name else ""
            for name in output_params
        },
    )
    return scored_df.withColumn(output, vector_to_array(col(output)))


@dataclass(frozen=True)
class Classifier:
    """A fitted `Learner`. If `models` is empty, it predicts the training class priors in `class_shares`."""

    kind: str
    inputs: ModelInputs
    classes: Classes
    class_shares: list[float]
    models: list[Model | SparseForest]

    @property
    def is_sparse_forest(self) -> bool:
        return any(isinstance(model, SparseForest) for model in self.models)

    @cached_property
    def used_terms(self) -> np.ndarray | None:
        """IDs of the terms used in tree splits, as no other terms affect predictions. None means all terms."""
        if self.kind not in _TREE_KINDS or not self.models:
            return None
        feature_ids = [
            model.inputs if self.is_sparse_forest else model.featureImportances.indices
            for model in self.models
        ]
        term_ids = np.unique(np.concatenate(feature_ids)) - self.inputs.numeric
        return term_ids[term_ids >= 0]

    def _block_margins(self) -> Column:
        """Compute per-class margins for a model fitted on the output of `_expand_one_vs_rest`."""
        (model,) = self.models
        coefficients = model.coefficients.toArray().reshape(
            len(self.classes.labels), -1
        )
        weights = complex_literal(coefficients.tolist(), "array<array<double>>")
        intercept = model.intercept

        def compute_margin(class_coefs: Column, features: Column) -> Column:
            return intercept + array_sum(
                zip_with(class_coefs, features, lambda weight, value: weight * value)
            )

        return let(
            _with_bias(col("features")),
            lambda values: transform(weights, lambda w: compute_margin(w, values)),
        )

    def with_probabilities(self, rows: DataFrame, output: str) -> DataFrame:
        """Add an array column of class probabilities. Requires this classifier's `features` column."""
        if not self.models:
            return rows.withColumn(
                output, complex_literal(self.class_shares, "array<double>")
            )
        if self.is_sparse_forest:
            return rows.withColumn(
                output,
                self.models[0].probabilities(col("features"), len(self.classes.labels)),
            )
        if self.kind == "svm" and len(self.classes.labels) > 2:
            return rows.withColumn(
                output,
                _normalize_probabilities(
                    _margins_to_probabilities(self._block_margins())
                ),
            )
        if self.kind == "svm":
            margins_df = _with_output(rows, self.models[0], "rawPredictionCol", output)
            return margins_df.withColumn(output, _margins_to_probabilities(col(output)))
        if len(self.models) == 1:
            return _with_output(rows, self.models[0], "probabilityCol", output)
        ovr_cols = [f"_against_rest_{index}" for index in range(len(self.models))]
        for model, name in zip(self.models, ovr_cols):
            rows = _with_output(rows, model, "probabilityCol", name)
        return rows.withColumn(
            output,
            _normalize_probabilities(array(*(col(name)[1] for name in ovr_cols))),
        ).drop(*ovr_cols)

    def with_top_class(
        self, rows: DataFrame, label: str, confidence: str, only: Column
    ) -> DataFrame:
        """Add the most probable label and its probability. Rows not matching `only` skip scoring and get nulls.

        A sparse forest reads `numeric` and `terms` directly; all other models read `features`.
        """
        top = col("_top")
        if self.is_sparse_forest:
            use_small_arrow_batches(rows.sparkSession)
            terms = when(only, col("terms"))
            prediction = self.models[0].top_class(
                col("numeric"), terms, len(self.classes.labels)
            )
            output_cols = {
                label: get(self.classes.as_array(), top["index"]),
                confidence: top["p"],
            }
        else:
            rows = self.with_probabilities(rows, "_top")
            prediction = when(only, top)
            output_cols = {
                label: self.classes.most_probable(top),
                confidence: array_max(top),
            }
        return rows.withColumn("_top", prediction).withColumns(output_cols).drop("_top")

    def save(self, folder: Folder) -> None:
        if self.is_sparse_forest:
            self.models[0].save(folder)
        else:
            save_tasks = [
                partial(model.save, (folder / f"model-{index}").path)
                for index, model in enumerate(self.models)
            ]
            run_concurrently(folder.spark, *save_tasks)
        metadata = {
            "kind": self.kind,
            "inputs": asdict(self.inputs),
            "classes": asdict(self.classes),
            "class_shares": self.class_shares,
            "models": len(self.models),
            "sparse_forest": self.is_sparse_forest,
        }
        folder.write_document("classifier.json", metadata)

    @classmethod
    def load(cls, folder: Folder) -> Classifier:
        metadata = folder.read_document("classifier.json")
        load_model = ALGORITHMS[metadata["kind"]][1].load
        load_tasks = [
            partial(load_model, (folder / f"model-{index}").path)
            for index in range(metadata["models"])
        ]
        inputs = ModelInputs(**metadata["inputs"])
        classes = Classes(**metadata["classes"])
        models = (
            [SparseForest.load(folder)]
            if metadata.get("sparse_forest")
            else run_concurrently(folder.spark, *load_tasks)
        )
        return cls(metadata["kind"], inputs, classes, metadata["class_shares"], models)


def collect_used_terms(classifiers: Iterable[Classifier]) -> np.ndarray | None:
    """Return the union of the classifiers' `used_terms`, or None if any of them uses all terms."""
    term_ids = [classifier.used_terms for classifier in classifiers]
    return (
        None
        if any(ids is None for ids in term_ids)
        else np.unique(np.concatenate(term_ids))
    )


def score(rows: DataFrame, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Replace the feature columns with each classifier's class probabilities. All must share one featurizer."""
    rows = next(iter(classifiers.values())).inputs.assemble(rows)
    for output, classifier in classifiers.items():
        rows = classifier.with_probabilities(rows, output)
    return rows.drop("features")
