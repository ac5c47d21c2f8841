"""A fitted forest that stores each leaf's class distribution sparsely.

MLlib stores a value for every class in every node, sends them all to each task, and sums them for
each row and tree. With a thousand weakness classes, nearly all of these values are zero.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, unwrap_udt

from vulnlake.functions.batches import CooMatrix, as_lists, to_matrix, slice_batch
from vulnlake.sources.folders import Folder

BATCH_ROWS = 128
# Votes from leaves with more classes than this are summed by dense matrix multiplication.
MAX_DENSE_CLASSES = 32
# Sums of multiples of this value are exact in floating point, so a row's votes do not depend on the rest of its batch.
PROBABILITY_RESOLUTION = 2.0**-40


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _to_dense_matrix(vectors: pa.StructArray) -> np.ndarray:
    """Convert MLlib vectors, each either dense or sparse, to a dense matrix."""
    vector_types, sizes, indices, values = vectors.flatten()
    lengths = values.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    col_indices = _concat_ranges(0, lengths)
    col_indices[np.repeat(vector_types.to_numpy() == 0, lengths)] = (
        indices.flatten().to_numpy()
    )
    matrix = np.zeros((len(vectors), sizes[0].as_py() or lengths[0]))
    matrix[row_indices, col_indices] = values.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class SparseForest:
    """The nodes of all trees, stored in flat arrays indexed by node ID.

    A row moves to a node's `left` child, or to `left + 1` if its feature value exceeds the threshold. A leaf points
    to itself. `starts` holds each leaf's CSR-style offset into `classes` and their probabilities in `shares`.
    """

    roots: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    starts: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    def _leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf that each row reaches in each tree."""
        nodes = np.tile(self.roots, (len(features), 1))
        row_offsets = np.arange(len(features))[:, None] * features.shape[1]
        while True:
            exceeds_threshold = features.take(
                row_offsets + self.inputs.take(nodes)
            ) > self.thresholds.take(nodes)
            nodes, previous_nodes = self.left.take(nodes) + exceeds_threshold, nodes
            if np.array_equal(nodes, previous_nodes):
                return nodes

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def _votes(
        self, row_indices: np.ndarray, leaves: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum the class probabilities of each (row, leaf) pair into a rows-by-classes matrix."""
        entry_indices = _concat_ranges(self.starts[leaves], self._lengths[leaves])
        flat_indices = (
            np.repeat(row_indices * shape[1], self._lengths[leaves])
            + self.classes[entry_indices]
        )
        return np.bincount(
            flat_indices, self.shares[entry_indices], np.prod(shape)
        ).reshape(shape)

    def _probabilities(self, features: np.ndarray, num_classes: int) -> np.ndarray:
        leaves = self._leaves(features)
        is_dense = self._lengths[leaves] > MAX_DENSE_CLASSES
        dense_leaves, inverse_indices = np.unique(leaves[is_dense], return_inverse=True)
        leaf_indicators = np.zeros((len(features), len(dense_leaves)))
        leaf_indicators[is_dense.nonzero()[0], inverse_indices] = 1
        distributions = np.zeros((len(dense_leaves), num_classes))
        for distribution, entry_slice in zip(
            distributions,
            map(slice, self.starts[dense_leaves], self.starts[dense_leaves + 1]),
        ):
            distribution[self.classes[entry_slice]] = self.shares[entry_slice]
        votes = leaf_indicators @ distributions
        votes += self._votes((~is_dense).nonzero()[0], leaves[~is_dense], votes.shape)
        return votes / votes.sum(axis=1, keepdims=True)

    def probabilities(self, features: Column, num_classes: int) -> Column:
        """Return class probabilities for a vector column, averaging the leaf distributions over all trees."""

        @arrow_udf("array<double>")
        def predict_probabilities(vectors: pa.Array) -> pa.Array:
            batch_probabilities = (
                self._probabilities(_to_dense_matrix(batch), num_classes)
                for batch in slice_batch(vectors, BATCH_ROWS)
            )
            return pa.concat_arrays(list(map(as_lists, batch_probabilities)))

        return predict_probabilities(unwrap_udt(features))

    def top_class(self, numeric: Column, terms: Column, num_classes: int) -> Column:
        """Return a struct of the most probable class's `index` and probability `p`. Ties go to the lowest index.

        Rows with null `terms` are skipped and return null.
        """
        used_features, remapped_inputs = np.unique(self.inputs, return_inverse=True)
        compact_forest = replace(self, inputs=remapped_inputs)

        @arrow_udf("struct<index: int, p: double>")
        def predict_top_class(numeric: pa.Array, terms: pa.Array) -> pa.Array:
            valid_rows = np.flatnonzero(terms.is_valid())
            top_indices = np.zeros(len(terms), np.int32)
            top_probabilities = np.zeros(len(terms))
            for batch_rows in (
                valid_rows[start : start + BATCH_ROWS]
                for start in range(0, len(valid_rows), BATCH_ROWS)
            ):
                numeric_matrix = to_matrix(numeric.take(batch_rows))
                features = np.zeros((len(batch_rows), len(used_features) + 1))
                num_used_numeric = used_features.searchsorted(numeric_matrix.shape[1])
                term_weights = CooMatrix.from_arrow(terms.take(batch_rows))
                # Map all terms that no tree splits on to the unused last column.
                term_to_column = np.full(
                    max(used_features[-1], term_weights.columns.max(initial=0)) + 1,
                    len(used_features),
                )
                term_to_column[
                    used_features[num_used_numeric:] - numeric_matrix.shape[1]
                ] = np.arange(num_used_numeric, len(used_features))
                features[:, :num_used_numeric] = numeric_matrix[
                    :, used_features[:num_used_numeric]
                ]
                features.ravel()[
                    term_weights.rows * features.shape[1]
                    + term_to_column.take(term_weights.columns)
                ] = term_weights.values
                probabilities = compact_forest._probabilities(features, num_classes)
                top_indices[batch_rows], top_probabilities[batch_rows] = (
                    probabilities.argmax(axis=1),
                    probabilities.max(axis=1),
                )
            return pa.StructArray.from_arrays(
                [top_indices, top_probabilities], ["index", "p"], mask=terms.is_null()
            )

        return predict_top_class(numeric, terms)

    def save(self, folder: Folder) -> None:
        folder.write_document(
            "forest.json",
            {field.name: getattr(self, field.name).tolist() for field in fields(self)},
        )

    @classmethod
    def load(cls, folder: Folder) -> SparseForest:
        return cls(
            **{
                name: np.array(values)
                for name, values in folder.read_document("forest.json").items()
            }
        )
