"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by few random splits are anomalies.

MLlib has no implementation. As in the paper, each tree is grown from a small sample, here with one
`applyInArrow` group per tree. The fitted forest has a fixed size and scores all rows without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from vulnlake.functions.batches import CooMatrix, to_matrix
from vulnlake.operators.ranking import top_k
from vulnlake.operators.sampling import SEED
from vulnlake.session import get_parallelism
from vulnlake.sources.folders import Folder

NUM_TREES = 100
ROWS_PER_TREE = 256
BLOCK_ROWS = 256

_TREE_ARRAYS = ("features", "thresholds", "path_lengths")


def _expected_path_length(n: int) -> float:
    """Return the average number of random splits needed to isolate one of `n` rows."""
    return 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1


def _grow_tree(
    sample: CooMatrix, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build a complete binary tree in heap order. Below a node that cannot be split, all rows go left."""
    columns = np.unique(sample.columns)
    num_internal_nodes = 2**max_depth - 1
    features = np.zeros(num_internal_nodes, np.int64)
    thresholds = np.full(num_internal_nodes, np.finfo(float).max)
    path_lengths = np.zeros(2**max_depth)
    stack = [(0, 0, sample.dense(columns))]
    while stack:
        node, depth, rows = stack.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        if depth == max_depth or not (low < high).any():
            leftmost_leaf = ((node + 1) << (max_depth - depth)) - 1 - num_internal_nodes
            path_lengths[leftmost_leaf] = depth + _expected_path_length(len(rows))
            continue
        column = rng.choice(np.flatnonzero(low < high))
        threshold = min(
            rng.uniform(low[column], high[column]), np.nextafter(high[column], -np.inf)
        )
        features[node], thresholds[node] = columns[column], threshold
        right_mask = rows[:, column] > threshold
        stack += [
            (2 * node + 1, depth + 1, rows[~right_mask]),
            (2 * node + 2, depth + 1, rows[right_mask]),
        ]
    return features, thresholds, path_lengths


def _sample_rows_per_tree(
    vectors_df: DataFrame, key_col: str, num_rows: int, trees: int, sample_size: int
) -> DataFrame:
    """Sample exactly `sample_size` rows per `tree` by key hash, from a candidate pool of bounded size."""
    pool_df = vectors_df.filter(
        pmod(xxhash64(lit(SEED), key_col), lit(num_rows)) < 2 * trees * sample_size
    )
    candidates_df = pool_df.select(
        key_col, explode(sequence(lit(1), lit(trees))).alias("tree")
    )
    sampled_keys_df = top_k(
        candidates_df,
        ["tree"],
        [xxhash64(lit(SEED), "tree", key_col), key_col],
        sample_size,
    )
    return pool_df.join(broadcast(sampled_keys_df), key_col).repartition(
        min(trees, get_parallelism(vectors_df.sparkSession)), "tree"
    )


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest that stores, per tree, each internal node's feature and threshold and each leaf's path length."""

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    sample_rows: int

    @classmethod
    def fit(
        cls, vectors_df: DataFrame, key_col: str, trees: int = NUM_TREES
    ) -> IsolationForest:
        """Fit on a sparse `vector` column. Sampling depends on the keys, not on partitioning or row order."""
        num_rows = vectors_df.count()
        sample_size = min(ROWS_PER_TREE, num_rows)
        max_depth = max(1, math.ceil(math.log2(sample_size)))

        def grow_tree(group: pa.Table) -> pa.Table:
            tree_id = group["tree"][0].as_py()
            sample = CooMatrix.from_arrow(
                group.sort_by("place")["vector"].combine_chunks()
            )
            tree_arrays = _grow_tree(
                sample, max_depth, np.random.default_rng([SEED, tree_id])
            )
            return pa.table(
                {
                    "tree": [tree_id],
                    **{name: [nodes] for name, nodes in zip(_TREE_ARRAYS, tree_arrays)},
                }
            )

        schema = "tree bigint, features array<bigint>, thresholds array<double>, path_lengths array<double>"
        samples_df = _sample_rows_per_tree(
            vectors_df, key_col, num_rows, trees, sample_size
        )
        forest = (
            samples_df.groupBy("tree")
            .applyInArrow(grow_tree, schema)
            .toArrow()
            .sort_by("tree")
        )
        return cls(*(to_matrix(forest[name]) for name in _TREE_ARRAYS), sample_size)

    def score(self, vector: Column) -> Column:
        """Return the anomaly score in (0, 1]; higher is more anomalous."""
        used_columns, node_columns = np.unique(self.features, return_inverse=True)
        tree_indices = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]

        def mean_path_lengths(block: CooMatrix) -> np.ndarray:
            values = block.dense(used_columns)
            nodes = np.zeros((block.size, len(tree_indices)), np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                feature_values = np.take_along_axis(
                    values, node_columns[tree_indices, nodes], axis=1
                )
                nodes = (
                    2 * nodes
                    + 1
                    + (feature_values > self.thresholds[tree_indices, nodes])
                )
            return self.path_lengths[tree_indices, nodes - num_internal_nodes].mean(
                axis=1
            )

        @arrow_udf("double")
        def anomaly_score(vectors: pa.Array) -> pa.Array:
            lengths = np.concatenate(
                [
                    mean_path_lengths(block)
                    for block in CooMatrix.in_blocks(vectors, BLOCK_ROWS)
                ]
            )
            return pa.array(
                2.0 ** (-lengths / max(_expected_path_length(self.sample_rows), 1))
            )

        return anomaly_score(vector)

    def save(self, folder: Folder) -> None:
        folder.write_document(
            "forest.json",
            {name: np.asarray(value).tolist() for name, value in vars(self).items()},
        )

    @classmethod
    def load(cls, folder: Folder) -> IsolationForest:
        model_data = folder.read_document("forest.json")
        return cls(
            *(np.array(model_data[name]) for name in _TREE_ARRAYS),
            model_data["sample_rows"],
        )
