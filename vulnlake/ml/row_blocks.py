"""Cache large training sets as blocks of rows for iterative, multi-pass fitting."""

from __future__ import annotations

import pickle
import threading
from collections import Counter
from collections.abc import (
    Callable,
    Generator,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from contextlib import contextmanager
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from vulnlake.functions.batches import CooMatrix, to_matrix

PACKED_SCHEMA = "packed binary"
# Spark copies a cached row several times when transferring it to Python, which is slow for multi-megabyte rows.
FRAGMENT_BYTES = 1 << 17


def packed(value: Any, **keys: int) -> pa.RecordBatch:
    """Return a single-row batch with the key columns and the pickled value in the `packed` column.

    Pass NumPy arrays in plain tuples, because executors cannot import this package.
    """
    return pa.record_batch(
        {
            **{name: [key] for name, key in keys.items()},
            "packed": [pickle.dumps(value, 5)],
        }
    )


def unpack_values(batch: pa.RecordBatch | pa.Table) -> Iterator[Any]:
    """Deserialise each value in the `packed` column."""
    return (pickle.loads(value.as_buffer()) for value in batch["packed"])


def split_into_fragments(value: Any) -> Iterator[pa.RecordBatch]:
    """Serialise a large value like `packed`, but across consecutive small rows terminated by an empty row."""
    payload = pickle.dumps(value, 5)
    for start in range(0, len(payload) + FRAGMENT_BYTES, FRAGMENT_BYTES):
        yield pa.record_batch({"packed": [payload[start : start + FRAGMENT_BYTES]]})


def reassemble_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    """Deserialise the values in a partition of `split_into_fragments` output."""
    buffers = (row.as_buffer() for batch in batches for row in batch["packed"])
    return (
        pickle.loads(b"".join(fragments))
        for has_data, fragments in groupby(buffers, lambda buffer: buffer.size > 0)
        if has_data
    )


def run_fits_in_lockstep(
    fits: Sequence[Generator], run_pass: Callable[[dict[int, Any]], Mapping[int, Any]]
) -> list[Any]:
    """Run generator-based fits together and return their results.

    Each fit yields requests for statistics on the data. One `run_pass` call serves all pending requests, keyed by
    fit index.
    """
    results = [None] * len(fits)
    responses = dict.fromkeys(range(len(fits)))
    while responses:
        requests = {}
        for fit_index, response in responses.items():
            try:
                requests[fit_index] = fits[fit_index].send(response)
            except StopIteration as stop:
                results[fit_index] = stop.value
        responses = requests and run_pass(requests)
    return results


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


class SparseEntries(NamedTuple):
    """COO entries (row index, feature index, value) for all numeric features and the terms present in each row."""

    rows: np.ndarray
    inputs: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> SparseEntries:
        numeric = to_matrix(batch["numeric"])
        row_indices, feature_indices = np.indices(numeric.shape).reshape(2, -1)
        terms = CooMatrix.from_arrow(batch["terms"])
        parts = (
            (row_indices, terms.rows),
            (feature_indices, terms.columns + numeric.shape[1]),
            (numeric.ravel(), terms.values),
        )
        return cls(*map(np.concatenate, parts))


class TrainingSubset(NamedTuple):
    """The training data for one fit: all folds except `held_out`, with per-class row counts and weights."""

    held_out: int
    class_rows: tuple[int, ...]
    class_weights: tuple[float, ...]


class RowBlocks:
    """Featurised rows with their `fold`, `target` and a `key_hash` that seeds per-row random sampling."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], numeric: int, terms: int):
        self.rows = rows.select(
            xxhash64(*keys).alias("key_hash"), "fold", "target", "numeric", "terms"
        )
        self.keys = keys
        self.numeric = numeric
        self.width = numeric + terms
        self._lock = threading.Lock()
        self._users = Counter()
        self._forms = {}

    @contextmanager
    def cached(
        self, cache_key: Hashable, build_blocks: Callable[[], tuple[DataFrame, Any]]
    ) -> Iterator[tuple[DataFrame, Any]]:
        """Yield the persisted blocks and metadata from `build_blocks`.

        Concurrent fits with the same `cache_key` share one reference-counted copy.
        """
        with self._lock:
            if cache_key not in self._forms:
                blocks_df, metadata = build_blocks()
                self._forms[cache_key] = blocks_df.persist(), metadata
            self._users[cache_key] += 1
        try:
            yield self._forms[cache_key]
        finally:
            with self._lock:
                self._users[cache_key] -= 1
                if not self._users[cache_key]:
                    self._forms.pop(cache_key)[0].unpersist()
