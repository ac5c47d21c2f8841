"""Data preparation shared by all training jobs: split labelled rows and fit the featurizer on the train split only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vulnlake.ml.featurizers import Featurizer, Recipe
from vulnlake.operators.sampling import (
    NUM_FOLDS,
    TEST_FRACTION,
    TRAIN,
    stratified_split,
)
from vulnlake.session import checkpoint_to_shared_dir


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split (train or test)."""
    return df.filter(col("split") == split)


def split_and_extract_features(
    labelled_df: DataFrame,
    key_cols: Sequence[str],
    recipe: Recipe,
    test_share: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign splits and folds stratified by `label`, and extract the features that need no fitting.

    Additional input columns are dropped unless listed in `keep`.
    """
    split_df = stratified_split(labelled_df, "label", key_cols, test_share, num_folds)
    output_cols = dict.fromkeys(
        [*key_cols, *keep, "label", "split", "fold", "text", "measures"]
    )
    return checkpoint_to_shared_dir(recipe.measure(split_df).select(*output_cols))


@dataclass(frozen=True)
class PreparedDataset:
    """Featurised train and test `rows`, checkpointed once for all fitting and scoring, and their fitted featurizer."""

    rows: DataFrame
    featurizer: Featurizer

    @classmethod
    def of(cls, raw_features_df: DataFrame, recipe: Recipe) -> PreparedDataset:
        """Fit scaling and vocabulary on the train split, then apply them to all rows.

        Expects the output of `split_and_extract_features`.
        """
        featurizer = Featurizer.fit(filter_split(raw_features_df, TRAIN), recipe)
        return cls(
            checkpoint_to_shared_dir(featurizer.finish(raw_features_df)), featurizer
        )

    @property
    def train(self) -> DataFrame:
        return filter_split(self.rows, TRAIN)
