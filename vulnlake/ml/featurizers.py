"""Fitted feature pipelines that produce the same `numeric` and `terms` columns for training and new data.

Featurization has two stages. A recipe extracts raw features, which requires no fitting. A `Featurizer` then
scales them and applies TF-IDF to the text, using statistics computed from the training data only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vulnlake.functions import advisory_features, code_features
from vulnlake.functions.columns import evaluate_once
from vulnlake.functions.java_syntax import parse_java_syntax
from vulnlake.functions.patterns import prepare_searchable_text
from vulnlake.functions.text import coalesce_text
from vulnlake.functions.weakness_rules import c_weakness_conditions
from vulnlake.ml.scaling import Scaling, feature_array
from vulnlake.ml.tfidf import WORD_NGRAMS, Analyzer, Vocabulary
from vulnlake.session import run_concurrently
from vulnlake.sources.folders import Folder

CODE_FAMILIES = {
    "keywords": code_features.keyword_counts,
    "indicators": code_features.indicator_features,
    "flags": code_features.flag_features,
    "categories": code_features.category_features,
    "c_weaknesses": c_weakness_conditions,
}


def _extract_numeric_features(
    df: DataFrame,
    keep_cols: Sequence[str],
    text: Column,
    features: Mapping[str, Column],
) -> DataFrame:
    """Select `keep_cols`, `text` and a `measures` array of the features, with their names in the column metadata."""
    raw_features = feature_array(features).alias(
        "measures", metadata={"names": list(features)}
    )
    return df.select(*keep_cols, text.alias("text"), raw_features)


@dataclass(frozen=True)
class CodeRecipe:
    """Features to extract from `code`: selected `CODE_FAMILIES`, plus optional terms and Java syntax counts."""

    families: Sequence[str]
    analyzer: Analyzer | None = None
    java_counts: bool = False

    def measure(self, df: DataFrame) -> DataFrame:
        """Add the `text` column for TF-IDF and the unscaled numeric features in `measures`."""
        prepared_df, code = prepare_searchable_text(
            df.withColumn("text", coalesce_text("code")), "text"
        )
        features = {
            f"{family}.{name}": value
            for family in self.families
            for name, value in CODE_FAMILIES[family](code).items()
        }
        if self.java_counts:
            prepared_df = prepared_df.withColumn(
                "_syntax", evaluate_once(parse_java_syntax(code.text))
            )
            _, *count_fields = prepared_df.schema["_syntax"].dataType.names
            features |= {f"java.{name}": col("_syntax")[name] for name in count_fields}
        return _extract_numeric_features(prepared_df, df.columns, code.text, features)


@dataclass(frozen=True)
class AdvisoryRecipe:
    """Text, weakness and date features of advisories. Scores and severities are excluded to avoid label leakage."""

    cwe_ids: Sequence[str]
    as_of: str
    analyzer: Analyzer | None = WORD_NGRAMS

    def measure(self, df: DataFrame) -> DataFrame:
        """Add the `text` column for TF-IDF and the unscaled numeric features in `measures`."""
        features = {
            **advisory_features.text_features(),
            **advisory_features.weakness_features(),
            **advisory_features.weakness_flags(self.cwe_ids),
            **advisory_features.date_features(self.as_of),
        }
        return _extract_numeric_features(
            df, df.columns, advisory_features.advisory_text(), features
        )


Recipe = CodeRecipe | AdvisoryRecipe
_RECIPES = {recipe.__name__: recipe for recipe in (CodeRecipe, AdvisoryRecipe)}


@dataclass(frozen=True)
class Featurizer:
    """A recipe with its fitted scaling and vocabulary."""

    recipe: Recipe
    scaling: Scaling
    vocabulary: Vocabulary | None

    @classmethod
    def fit(cls, raw_features_df: DataFrame, recipe: Recipe) -> Featurizer:
        """Fit the scaling and vocabulary on the output of `recipe.measure`."""
        scaling, vocabulary = run_concurrently(
            raw_features_df.sparkSession,
            lambda: Scaling.fit(
                raw_features_df,
                "measures",
                raw_features_df.schema["measures"].metadata["names"],
            ),
            lambda: (
                Vocabulary.fit(raw_features_df, col("text"), recipe.analyzer)
                if recipe.analyzer
                else None
            ),
        )
        return cls(recipe, scaling, vocabulary)

    def finish(
        self, raw_features_df: DataFrame, term_ids: np.ndarray | None = None
    ) -> DataFrame:
        """Convert the output of `recipe.measure` into `numeric` and, if there is a vocabulary, `terms`."""
        features = [self.scaling.apply(col("measures")).alias("numeric")]
        if self.vocabulary:
            vocab_size = len(self.vocabulary.terms)
            features.append(
                self.vocabulary.vector(col("text"), term_ids).alias(
                    "terms", metadata={"width": vocab_size}
                )
            )
        return raw_features_df.select("*", *features).drop("text", "measures")

    def transform(self, df: DataFrame, term_ids: np.ndarray | None = None) -> DataFrame:
        """Add the feature columns to new data. If `term_ids` is given, only those terms' weights are included."""
        return self.finish(self.recipe.measure(df), term_ids)

    def input_names(self) -> list[str]:
        """Return readable names for the numeric features and terms, in model input order."""
        return [
            *self.scaling.names,
            *(
                f"term:{term}"
                for term in (self.vocabulary.terms if self.vocabulary else ())
            ),
        ]

    def save(self, folder: Folder) -> None:
        folder.write_document(
            "recipe.json", {"kind": type(self.recipe).__name__, **asdict(self.recipe)}
        )
        self.scaling.save(folder)
        if self.vocabulary:
            self.vocabulary.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> Featurizer:
        config = folder.read_document("recipe.json")
        vocabulary = Vocabulary.load(folder) if config.pop("analyzer") else None
        recipe = _RECIPES[config.pop("kind")](
            **config, analyzer=vocabulary.analyzer if vocabulary else None
        )
        return cls(recipe, Scaling.load(folder), vocabulary)
