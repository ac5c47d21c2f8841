"""Classifiers saved together with their featurizer, ready to score new rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from vulnlake.errors import InputError
from vulnlake.functions.columns import evaluate_once
from vulnlake.ml.classifiers import Classifier, score, collect_used_terms
from vulnlake.ml.featurizers import Featurizer
from vulnlake.ml.training_sets import Classes
from vulnlake.session import run_concurrently
from vulnlake.sources.folders import Folder


def classifier_folder(folder: Folder, name: str) -> Folder:
    """Return the folder where a training job saves the named classifier."""
    return folder / "models" / name


def list_classifier_names(folder: Folder) -> list[str]:
    """Return the names of the classifiers saved by a training job."""
    return (folder / "models").names()


def save_classifiers(classifiers: Mapping[str, Classifier], folder: Folder) -> None:
    """Save each classifier under its name."""
    save_tasks = [
        partial(classifier.save, classifier_folder(folder, name))
        for name, classifier in classifiers.items()
    ]
    run_concurrently(folder.spark, *save_tasks)


def load_classifiers(
    folder: Folder, names: Sequence[str] | None = None
) -> dict[str, Classifier]:
    """Load the named classifiers, or all saved classifiers if `names` is None."""
    saved_names = list_classifier_names(folder)
    names = saved_names if names is None else names
    missing_names = sorted(set(names) - set(saved_names))
    if missing_names:
        raise InputError(
            f"There is no model {', '.join(missing_names)} in {folder.path}; it holds {', '.join(saved_names)}."
        )
    load_tasks = [
        partial(Classifier.load, classifier_folder(folder, name)) for name in names
    ]
    return dict(zip(names, run_concurrently(folder.spark, *load_tasks)))


def _with_top_cwe(df: DataFrame, classifier: Classifier, only: Column) -> DataFrame:
    """Add the most probable class as `top_cwe` and its probability as `cwe_confidence`; drop the feature columns."""
    return classifier.with_top_class(df, "top_cwe", "cwe_confidence", only).drop(
        "features", "numeric", "terms"
    )


@dataclass(frozen=True)
class SavedModel:
    """A classifier and its featurizer. Scoring is a projection and needs no shuffle."""

    name: str
    featurizer: Featurizer
    classifier: Classifier

    @classmethod
    def load(cls, folder: Folder, name: str | None = None) -> SavedModel:
        """Load the named model. `name` may be omitted if the folder contains exactly one model."""
        ((name, classifier),) = load_classifiers(
            folder, [name] if name else None
        ).items()
        return cls(name, Featurizer.load(folder), classifier)

    @property
    def classes(self) -> Classes:
        return self.classifier.classes

    def probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's array of class probabilities."""
        return score(
            self.featurizer.transform(df, self.classifier.used_terms),
            {output_col: self.classifier},
        )

    def name_weakness(self, chunks_df: DataFrame) -> DataFrame:
        """Add the predicted `top_cwe` and its `cwe_confidence` for each chunk's `code`."""
        features_df = self.featurizer.transform(chunks_df, self.classifier.used_terms)
        features_df = (
            features_df
            if self.classifier.is_sparse_forest
            else self.classifier.inputs.assemble(features_df)
        )
        return _with_top_cwe(features_df, self.classifier, lit(True))

    def detect(
        self, chunks_df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the probability that each chunk's `code` is vulnerable."""
        return self.probabilities(chunks_df, output_col).withColumn(
            output_col, self.classes.probability_of(True, col(output_col))
        )


@dataclass(frozen=True)
class TwoStageModel:
    """A vulnerability detector and a weakness (CWE) classifier that share one featurizer."""

    featurizer: Featurizer
    detector: Classifier
    weakness: Classifier

    @classmethod
    def load(cls, folder: Folder) -> TwoStageModel:
        return cls(Featurizer.load(folder), **load_classifiers(folder))

    def save(self, folder: Folder) -> None:
        self.featurizer.save(folder)
        save_classifiers({"detector": self.detector, "weakness": self.weakness}, folder)

    def score_featurised(
        self, df: DataFrame, named_from: float = 0.0, only: Column | None = None
    ) -> DataFrame:
        """Like `score`, for rows that already have their feature columns."""
        inputs = self.detector.inputs
        used_terms = self.detector.used_terms
        df = (
            inputs.assemble_beside(df, used_terms)
            if self.weakness.is_sparse_forest
            else inputs.assemble(df)
        )
        # Reference the detector's output once, inside the condition, so Spark evaluates it only for matching rows.
        probability = self.detector.classes.probability_of(True, col("_detector"))
        df = self.detector.with_probabilities(df, "_detector")
        probability = probability if only is None else when(only, probability)
        df = df.withColumn("_detector", probability).withColumn(
            "probability", evaluate_once(col("_detector"))
        )
        return _with_top_cwe(
            df.drop("_detector"), self.weakness, col("probability") >= named_from
        )

    def score_stored(self, df: DataFrame) -> DataFrame:
        """Run both stages on all previously featurised rows. Term weights are sent to Python once and not sent back."""
        if not self.weakness.is_sparse_forest:
            return self.score_featurised(df)
        features = self.detector.inputs.stored_features(self.detector.used_terms)
        classified_df = self.weakness.with_top_class(
            df.select("*", features), "top_cwe", "cwe_confidence", lit(True)
        )
        probability = self.detector.classes.probability_of(
            True, col("_detector")
        ).alias("probability")
        scored_df = self.detector.with_probabilities(classified_df, "_detector")
        return scored_df.select(
            *df.drop("numeric", "terms").columns,
            probability,
            "top_cwe",
            "cwe_confidence",
        )

    def score(
        self, chunks_df: DataFrame, named_from: float = 0.0, only: Column | None = None
    ) -> DataFrame:
        """Add the detector's `probability` for each chunk's `code`, and stage two's `top_cwe` and `cwe_confidence`.

        Stage two runs only where `probability` is at least `named_from`. Neither stage runs on rows that fail the
        `only` condition. Skipped stages produce null scores.
        """
        used_terms = collect_used_terms([self.detector, self.weakness])
        return self.score_featurised(
            self.featurizer.transform(chunks_df, used_terms), named_from, only
        )
