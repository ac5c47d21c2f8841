"""Exact Shapley values for binary tree-based classifiers (path-dependent TreeSHAP; Lundberg et al., 2020).

A tree's output is a sum over its leaves, and each leaf's term is a product with one factor per
feature on its path. For a known feature, the factor indicates whether the row satisfies that
feature's split conditions; for an unknown feature, it is the fraction of training rows that do.
The Shapley value of such a product is the integral of a polynomial, which Gauss-Legendre
quadrature computes exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, lit

from vulnlake.functions.batches import CooMatrix, to_matrix, group_by_size, slice_batch
from vulnlake.ml.classifiers import Classifier
from vulnlake.sources.folders import Folder

# Explain rows in chunks of this many bytes to amortise the fixed per-leaf call overhead.
STEP_BYTES = 32 << 20
EXPLAIN_BATCH_ROWS = 256


@dataclass(frozen=True)
class Leaf:
    """A leaf's output and, per feature on its path, the interval (low, high] and the fraction of rows that pass."""

    value: float
    features: list[int]
    lows: list[float]
    highs: list[float]
    shares: list[float]


def _load_saved_trees(
    classifier: Classifier, folder: Folder
) -> dict[int, dict[int, Row]]:
    """Load the tree nodes, keyed by tree ID and node ID.

    PySpark exposes nodes only through the saved model. Its hyperparameters bound its size, so it is safe to collect.
    """
    model_df = folder.spark.read.parquet((folder / "model-0" / "data").path)
    nodes_df = (
        model_df.withColumn("treeID", lit(0))
        if classifier.kind == "tree"
        else model_df.select("treeID", "nodeData.*")
    )
    trees = defaultdict(dict)
    for node in nodes_df.collect():
        trees[node.treeID][node.id] = node
    return trees


def _leaves(
    nodes: Mapping[int, Row], weight: float, is_regression: bool
) -> Iterator[Leaf]:
    stack = [(nodes[0], {})]
    while stack:
        node, path = stack.pop()
        if node.leftChild < 0:
            value = (
                node.prediction
                if is_regression
                else node.impurityStats[1] / sum(node.impurityStats)
            )
            lows, highs, fractions = (
                [bounds[i] for bounds in path.values()] for i in range(3)
            )
            yield Leaf(weight * value, list(path), lows, highs, fractions)
            continue
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, fraction = path.get(feature, (-np.inf, np.inf, 1.0))
        left = nodes[node.leftChild]
        right = nodes[node.rightChild]
        left_fraction = left.rawCount / (left.rawCount + right.rawCount)
        stack.append(
            (
                left,
                {
                    **path,
                    feature: (low, min(high, threshold), fraction * left_fraction),
                },
            )
        )
        stack.append(
            (
                right,
                {
                    **path,
                    feature: (
                        max(low, threshold),
                        high,
                        fraction * (1 - left_fraction),
                    ),
                },
            )
        )


@dataclass(frozen=True)
class TreeExplainer:
    """Explains the probability of class 1 for trees and forests, and its log-odds for boosted trees."""

    leaves: list[Leaf]
    scale: str

    @classmethod
    def load(cls, classifier: Classifier, folder: Folder) -> TreeExplainer:
        """Read the trees from the folder that the classifier was saved to."""
        if not classifier.models:
            return cls([], "probability")
        trees = _load_saved_trees(classifier, folder)
        is_boosted = classifier.kind == "boosting"
        if is_boosted:
            # MLlib's gradient-boosted trees predict half the log-odds.
            weights = [2 * weight for weight in classifier.models[0].treeWeights]
        else:
            weights = [1 / len(trees)] * len(trees)
        leaves = [
            leaf
            for tree_id, weight in enumerate(weights)
            for leaf in _leaves(trees[tree_id], weight, is_boosted)
        ]
        return cls(leaves, "log_odds" if is_boosted else "probability")

    def narrowed(self) -> tuple[list[int], TreeExplainer]:
        """Return the features used in splits and an explainer reindexed to them. No other feature can contribute."""
        used_features = sorted(
            {feature for leaf in self.leaves for feature in leaf.features}
        ) or [0]
        leaves = [
            replace(
                leaf, features=np.searchsorted(used_features, leaf.features).tolist()
            )
            for leaf in self.leaves
        ]
        return used_features, replace(self, leaves=leaves)

    def base_value(self) -> float:
        """Return the expected model output when no feature is known."""
        return float(sum(leaf.value * np.prod(leaf.shares) for leaf in self.leaves))

    def values(self, rows: np.ndarray) -> np.ndarray:
        """Compute SHAP values per row and feature. A row's values plus the base value sum to its model output."""
        max_path_length = max((len(leaf.features) for leaf in self.leaves), default=0)
        points, weights = np.polynomial.legendre.leggauss(max_path_length // 2 + 1)
        prob_known = (points + 1) / 2
        weights = weights / 2
        values_by_feature = np.ascontiguousarray(rows.T)
        contributions = np.zeros_like(values_by_feature)
        for leaf in self.leaves:
            lows, highs, fractions = (
                np.array(field)[:, None]
                for field in (leaf.lows, leaf.highs, leaf.shares)
            )
            path_values = values_by_feature[leaf.features]
            # Rows that satisfy the same leaf conditions get the same contributions, so compute each bitmask only once.
            bits = (1 << np.arange(len(path_values))).astype(
                np.min_scalar_type((1 << len(path_values)) - 1)
            )[:, None]
            mask_indices, unique_masks = pd.factorize(
                np.bitwise_or.reduce(
                    ((path_values > lows) & (path_values <= highs)) * bits
                )
            )
            satisfied = (unique_masks & bits > 0).astype(float)
            # Each feature's expected factor at each quadrature point, when the row fails or meets its conditions.
            unmet_factors = fractions * (1 - prob_known)
            met_factors = unmet_factors + prob_known
            log_products = (
                np.log(met_factors / unmet_factors).T @ satisfied
                + np.log(unmet_factors).sum(axis=0)[:, None]
            )
            products = (leaf.value * weights)[:, None] * np.exp(log_products)
            gain = (1 - fractions) / met_factors
            loss = fractions / unmet_factors
            for feature, mask_contributions in zip(
                leaf.features, satisfied * ((gain + loss) @ products) - loss @ products
            ):
                contributions[feature] += mask_contributions.take(mask_indices)
        return contributions.T

    def _steps(self, batches: Iterable[Sequence[pa.Array]]) -> Iterator[CooMatrix]:
        """Yield the non-zero SHAP values for batches of `numeric` and `terms`, as small sparse matrices."""
        used_features, explainer = self.narrowed()
        feature_indices = np.array(used_features)
        rows_per_chunk = max(1, STEP_BYTES // (8 * len(used_features)))
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in zip(
                *(slice_batch(column, EXPLAIN_BATCH_ROWS) for column in batch)
            )
        )
        matrices = (
            CooMatrix.from_arrow(terms).after(to_matrix(numeric)).dense(feature_indices)
            for numeric, terms in slices
        )
        for chunk in group_by_size(matrices, rows_per_chunk):
            values = np.concatenate(
                chunk,
                out=np.empty((sum(map(len, chunk)), len(used_features)), order="F"),
            )
            chunk.clear()
            values = explainer.values(values)
            for start in range(0, len(values), EXPLAIN_BATCH_ROWS):
                shap_batch = values[start : start + EXPLAIN_BATCH_ROWS].copy()
                nonzero = np.flatnonzero(shap_batch != 0)
                yield CooMatrix(
                    len(shap_batch),
                    nonzero // len(used_features),
                    feature_indices[nonzero % len(used_features)],
                    shap_batch.take(nonzero),
                )
            del values

    def contributions(self, numeric: Column, terms: Column) -> Column:
        """Return a struct of each row's non-zero SHAP `values`, their feature indices (`inputs`) and their `total`."""

        @arrow_udf("struct<inputs: array<int>, values: array<double>, total: double>")
        def shapley_values(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for shap_batch in self._steps(batches):
                totals = np.bincount(
                    shap_batch.rows, shap_batch.values, shap_batch.size
                ).astype(float)
                yield pa.StructArray.from_arrays(
                    [*shap_batch.to_arrow().flatten(), totals],
                    ["inputs", "values", "total"],
                )

        return shapley_values(numeric, terms)

    def impacts(self, rows: DataFrame) -> DataFrame:
        """Sum the absolute SHAP values of featurised rows as `impact`, per partition and contributing `input`."""

        def sum_partition_impacts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(
                max(
                    (feature for leaf in self.leaves for feature in leaf.features),
                    default=0,
                )
                + 1
            )
            for shap_batch in self._steps(batch.columns for batch in batches):
                sums += np.bincount(
                    shap_batch.columns, np.abs(shap_batch.values), len(sums)
                )
            yield pa.record_batch(
                {
                    "input": np.flatnonzero(sums).astype(np.int32),
                    "impact": sums[sums != 0],
                }
            )

        return rows.select("numeric", "terms").mapInArrow(
            sum_partition_impacts, "input int, impact double"
        )
