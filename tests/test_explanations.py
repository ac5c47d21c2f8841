"""Test Shapley contributions from feature columns against values computed on the equivalent dense matrix."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.test_large_training_sets import make_feature_df
from vulnlake.ml import shapley
from vulnlake.ml.shapley import Leaf, TreeExplainer
from vulnlake.ml.training_sets import ModelInputs

LEAVES = [
    Leaf(2.0, [0, 5], [0.0, 0.2], [np.inf, 0.9], [0.5, 0.25]),
    Leaf(0.0, [9], [0.1], [np.inf], [0.3]),
]
EXPLAINER = TreeExplainer([*LEAVES, Leaf(1.0, [], [], [], [])], "probability")


@pytest.fixture(scope="module")
def explained(spark):
    """Return a feature DataFrame and its expected contributions from the two-player Shapley formula."""
    df = make_feature_df(spark)
    features = np.array(
        [row.features.toArray() for row in ModelInputs(2, 40).assemble(df).collect()]
    )
    mask_0 = features[:, 0] > 0
    mask_5 = (features[:, 5] > 0.2) & (features[:, 5] <= 0.9)
    expected = np.zeros(features.shape)
    expected[:, 0], expected[:, 5] = (mask_0 - 0.5) * (mask_5 + 0.25), (
        mask_5 - 0.25
    ) * (mask_0 + 0.5)
    return df, expected


def test_contributions_are_computed_from_feature_columns_and_omit_zeros(
    explained, monkeypatch
):
    monkeypatch.setattr(shapley, "STEP_BYTES", 1000)
    df, expected = explained
    actual = [
        row[0]
        for row in df.select(
            EXPLAINER.contributions(col("numeric"), col("terms"))
        ).collect()
    ]
    assert all(explanation.inputs == [0, 5] for explanation in actual)
    assert np.array([explanation.values for explanation in actual]) == pytest.approx(
        expected[:, [0, 5]]
    )
    assert [explanation.total for explanation in actual] == pytest.approx(
        expected.sum(axis=1)
    )


def test_impacts_are_aggregated_per_partition(explained):
    df, expected = explained
    impacts_df = EXPLAINER.impacts(df)
    sums = np.abs(expected).sum(axis=0)
    assert impacts_df.count() == 2 * df.rdd.getNumPartitions()
    assert dict(impacts_df.groupBy("input").sum("impact").collect()) == pytest.approx(
        {0: sums[0], 5: sums[5]}
    )
