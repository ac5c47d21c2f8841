"""Conversions between Arrow batches and NumPy arrays for vectorized computation on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")

# Spark schema of a sparse vector: indices in ascending order and their values.
SPARSE_VECTOR_SCHEMA = "struct<ids: array<int>, weights: array<double>>"


def slice_batch(
    batch: pa.Array | pa.RecordBatch, max_rows: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch into slices of at most `max_rows` rows to keep intermediate arrays small."""
    return (batch.slice(start, max_rows) for start in range(0, len(batch), max_rows))


def group_by_size(
    items: Iterable[T], target_size: int, size_func: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield groups of consecutive items whose total size reaches `target_size`; the last may be smaller.

    The yielded list is cleared and reused for the next group.
    """
    buffer, remaining = [], target_size
    for item in items:
        buffer.append(item)
        remaining -= size_func(item)
        if remaining <= 0:
            yield buffer
            buffer.clear()
            remaining = target_size
    if buffer:
        yield buffer


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length numeric lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_mllib_vectors(vectors: pa.StructArray, num_features: int) -> pa.StructArray:
    """Convert a batch of `SPARSE_VECTOR_SCHEMA` values to MLlib's `VectorUDT` layout without copying the entries."""
    is_dense = np.zeros(len(vectors), np.int8)
    sizes = np.full(len(vectors), num_features, np.int32)
    return pa.StructArray.from_arrays(
        [is_dense, sizes, *vectors.flatten()], ["type", "size", "indices", "values"]
    )


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix with `size` rows in coordinate (COO) format, with entries sorted by row and column."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> CooMatrix:
        """Build a matrix from a batch of `SPARSE_VECTOR_SCHEMA` values."""
        ids, weights = vectors.flatten()
        rows = np.repeat(np.arange(len(vectors)), ids.value_lengths().to_numpy())
        return cls(
            len(vectors),
            rows,
            ids.flatten().to_numpy().astype(np.intp),
            weights.flatten().to_numpy(),
        )

    @classmethod
    def in_blocks(cls, vectors: pa.StructArray, block_rows: int) -> Iterator[CooMatrix]:
        """Yield one matrix per block of `block_rows` rows, so that densifying a block uses little memory."""
        for start in range(0, len(vectors), block_rows):
            yield cls.from_arrow(vectors.slice(start, block_rows))

    def per_row(self, entries: np.ndarray | pa.Array) -> pa.ListArray:
        """Group an array aligned with the stored entries into one list per row."""
        offsets = np.searchsorted(self.rows, np.arange(self.size + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, entries)

    def to_arrow(self) -> pa.StructArray:
        """Convert the rows to a batch of `SPARSE_VECTOR_SCHEMA` values."""
        fields = [
            self.per_row(self.columns.astype(np.int32)),
            self.per_row(self.values),
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "weights"])

    def only(self, columns: Sequence[int] | None) -> CooMatrix:
        """Filter to the entries in the given columns without reindexing. None keeps all columns."""
        if columns is None:
            return self
        entry_indices = np.flatnonzero(
            np.isin(self.columns, np.asarray(columns, np.intp), kind="table")
        )
        return CooMatrix(
            self.size,
            self.rows[entry_indices],
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def after(self, matrix: np.ndarray) -> CooMatrix:
        """Prepend the columns of a dense matrix, storing only its nonzero entries."""
        rows, columns = np.nonzero(matrix)
        insert_positions = np.searchsorted(self.rows, rows)
        array_pairs = (
            (self.rows, rows),
            (self.columns + matrix.shape[1], columns),
            (self.values, matrix[rows, columns]),
        )
        return CooMatrix(
            self.size,
            *(
                np.insert(existing, insert_positions, new)
                for existing, new in array_pairs
            ),
        )

    def select(self, columns: Sequence[int]) -> CooMatrix:
        """Select the given columns, which must be in ascending order, and reindex them from 0."""
        columns = np.asarray(columns, np.intp)
        index_map = np.full(
            max(columns.max(initial=0), self.columns.max(initial=0)) + 1, -1
        )
        index_map[columns] = np.arange(len(columns))
        entry_indices = np.flatnonzero((index_map >= 0)[self.columns])
        return CooMatrix(
            self.size,
            self.rows[entry_indices],
            index_map[self.columns[entry_indices]],
            self.values[entry_indices],
        )

    def dense(self, columns: Sequence[int]) -> np.ndarray:
        """Return the given columns, which must be in ascending order, as a dense matrix."""
        selected = self.select(columns)
        matrix = np.zeros((self.size, len(columns)))
        matrix[selected.rows, selected.columns] = selected.values
        return matrix

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector. Results do not depend on how rows are batched."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.size)
