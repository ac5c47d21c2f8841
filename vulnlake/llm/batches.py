"""Helpers for Arrow text batches in UDFs: size-bounded blocks, and ragged arrays stored as values plus offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

BLOCK_BYTES = 4 << 20

Transform = Callable[[pa.Array], pa.Array]


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most `max_size`. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def _get_value_offsets(values: pa.Array) -> np.ndarray:
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    raw_offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return raw_offsets[values.offset :].astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and the value offsets into that view."""
    offsets = _get_value_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of a flat array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_python_objects(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_struct_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow array with one list of structs per segment of the flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), structs)


def blocks(values: pa.Array, max_size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of at most `max_size` text bytes or list elements. An oversized value gets its own slice."""
    if len(values):
        yield from (
            values[block_slice]
            for block_slice in slice_by_size(_get_value_offsets(values), max_size)
        )
    # Python workers are reused across tasks and would otherwise retain the memory allocated for the largest block.
    pa.default_memory_pool().release_unused()


def make_block_udf(
    transform_factory: Callable[[], Transform],
    return_type: str,
    max_size: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that transforms its input block by block, calling `transform_factory` once per task."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            yield from map(transform, blocks(batch, max_size))

    return arrow_udf(transform_batches, return_type)
