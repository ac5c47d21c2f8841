"""Global and per-advisory explanations for the tree-based classifiers from `advisory_risk_training`.

A feature name is a column name, 'cwe:' followed by a CWE ID, or 'term:' followed by a word or phrase.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, lit, posexplode

from vulnlake.functions.columns import complex_literal, create_literal_df
from vulnlake.ml.classifiers import Classifier
from vulnlake.ml.featurizers import Featurizer
from vulnlake.ml.preparation import filter_split
from vulnlake.ml.saved_models import (
    classifier_folder,
    list_classifier_names,
    load_classifiers,
)
from vulnlake.ml.shapley import TreeExplainer
from vulnlake.operators.ranking import top_k
from vulnlake.operators.sampling import TEST
from vulnlake.plans.training.advisories import saved_risk_models
from vulnlake.session import run_concurrently, use_small_arrow_batches
from vulnlake.sources.folders import Folder
from vulnlake.sources.workspace import Workspace

TREE_MODELS = ("random_forest", "decision_tree", "gradient_boosting")


@dataclass(frozen=True)
class _TreeModels:
    """The saved tree-based risk classifiers, with the featurizer and test split of their dataset."""

    folder: Folder
    classifiers: dict[str, Classifier]
    featurizer: Featurizer
    test_rows: DataFrame

    @classmethod
    def load(cls, workspace: Workspace) -> _TreeModels:
        models_folder, dataset_folder = saved_risk_models(workspace)
        classifiers = load_classifiers(
            models_folder,
            [
                name
                for name in list_classifier_names(models_folder)
                if name in TREE_MODELS
            ],
        )
        return cls(
            models_folder,
            classifiers,
            Featurizer.load(dataset_folder),
            filter_split(dataset_folder.read_table("rows"), TEST),
        )

    def _explainer(self, model_name: str) -> TreeExplainer:
        return TreeExplainer.load(
            self.classifiers[model_name], classifier_folder(self.folder, model_name)
        )

    def _feature(self) -> Column:
        return get(
            complex_literal(self.featurizer.input_names(), "array<string>"), "input"
        ).alias("feature")

    def _contributions_of(self, model_name: str) -> DataFrame:
        explainer = self._explainer(model_name)
        base_value = lit(explainer.base_value())
        return (
            self.test_rows.select(
                "doc_id",
                explainer.contributions(col("numeric"), col("terms")).alias("found"),
            )
            .select(
                "doc_id",
                (base_value + col("found.total")).alias("prediction"),
                "found.inputs",
                "found.values",
            )
            .select(
                "doc_id",
                "prediction",
                "values",
                posexplode("inputs").alias("place", "input"),
            )
            .withColumn("contribution", get("values", "place"))
            .select(
                lit(model_name).alias("model"),
                "doc_id",
                self._feature(),
                "contribution",
                base_value.alias("base_value"),
                "prediction",
                lit(explainer.scale).alias("scale"),
            )
        )

    def _impacts_of(self, model_name: str) -> DataFrame:
        explainer = self._explainer(model_name)
        model_col = lit(model_name).alias("model")
        scale_col = lit(explainer.scale).alias("scale")
        return explainer.impacts(self.test_rows).select(
            model_col, self._feature(), scale_col, "impact"
        )

    def _of_all(self, explain_model: Callable[[str], DataFrame]) -> DataFrame:
        use_small_arrow_batches(self.folder.spark)
        per_model_dfs = run_concurrently(
            self.folder.spark,
            *(partial(explain_model, name) for name in self.classifiers),
        )
        return reduce(DataFrame.union, per_model_dfs)

    def contributions(self) -> DataFrame:
        return self._of_all(self._contributions_of)

    def impacts(self) -> DataFrame:
        """Return partial sums of the absolute `contributions`, without materializing one row per contribution."""
        return self._of_all(self._impacts_of)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = 20,
) -> DataFrame:
    """List the top features of each tree-based risk classifier by impurity-based importance.

    Result: `limit` rows per model; importances are normalized to sum to 1 over all of a model's features.
    """
    tree_models = _TreeModels.load(Workspace(spark, data_dir, output_dir))
    importance_rows = [
        {"model": name, "feature": feature, "importance": importance}
        for name, classifier in tree_models.classifiers.items()
        for model in classifier.models
        for feature, importance in zip(
            tree_models.featurizer.input_names(), model.featureImportances.toArray()
        )
    ]
    importances_df = create_literal_df(
        spark, importance_rows, "model string, feature string, importance double"
    )
    ranked_df = top_k(importances_df, ["model"], [desc("importance"), "feature"], limit)
    return ranked_df.select("model", "place", "feature", "importance")


def prediction_explanations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose every held-out prediction of the tree-based risk classifiers into per-feature Shapley contributions.

    Each `prediction` equals its `base_value` plus the sum of its contributions. The `scale` is the
    probability of high risk, or its log-odds for gradient boosting.

    Result: one row per model, test advisory and feature with a non-zero contribution.
    """
    return _TreeModels.load(Workspace(spark, data_dir, output_dir)).contributions()


def explanation_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = 20,
) -> DataFrame:
    """Rank the features of each tree-based risk classifier by their mean absolute Shapley contribution.

    Unlike `feature_importance`, this measures a feature's effect on held-out advisories.

    Result: up to `limit` rows per model.
    """
    tree_models = _TreeModels.load(Workspace(spark, data_dir, output_dir))
    mean_impact = F.sum("impact") / tree_models.test_rows.count()
    impacts_df = (
        tree_models.impacts()
        .groupBy("model", "feature", "scale")
        .agg(mean_impact.alias("mean_impact"))
    )
    ranked_df = top_k(impacts_df, ["model"], [desc("mean_impact"), "feature"], limit)
    return ranked_df.select("model", "place", "feature", "mean_impact", "scale")
