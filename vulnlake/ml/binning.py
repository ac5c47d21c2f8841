"""Candidate split thresholds for trees, and sparse row blocks that store only features outside their default bin.

A stored entry takes three bytes. Default values, such as an absent term or a flag that is off in most rows, take none.
A block is cached as one row per feature, so each pass sends only the features it needs to Python.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, pmod, when

from vulnlake.functions.batches import slice_batch
from vulnlake.functions.columns import any_of
from vulnlake.ml.row_blocks import (
    PACKED_SCHEMA,
    SparseEntries,
    RowBlocks,
    TrainingSubset,
    narrowed,
    packed,
    unpack_values,
)

# As in MLlib, candidate thresholds come from a sample of about this size. Splits are then chosen using all rows.
THRESHOLD_SAMPLE_ROWS = 10_000
STEP_ROWS = 256
BLOCK_ROWS = 1 << 16
BLOCK_ENTRIES = 5_000_000
# Sort the sample this many features at a time to keep the working arrays small.
INPUTS_PER_GROUP = 256
_BINNED_SCHEMA = "input int, rows binary, bins binary"
# Sentinel `input` value for a block's footer row, which holds the data that is not specific to a feature.
_END_OF_BLOCK = -1


def _compute_quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    """Return midpoints between sorted distinct values that split them into bins of roughly equal weight."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cum_weights = np.cumsum(weights)
    ranks = np.arange(1, bins)
    nearest_indices = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        ranks * cum_weights[-1] / bins,
        side="right",
    )
    distinct_indices = np.maximum.accumulate(nearest_indices - ranks) + ranks
    return midpoints[distinct_indices[distinct_indices < len(midpoints)]]


def _members(group_ids: np.ndarray, count: int) -> list[np.ndarray]:
    """Return the sorted indices at which each group id in `range(count)` occurs."""
    return np.split(
        np.argsort(group_ids, kind="stable"),
        np.cumsum(np.bincount(group_ids, minlength=count))[:-1],
    )


def _group_by_input(
    sample: Iterable[pa.RecordBatch], width: int
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
    """Return the targets of all rows, and an iterator over each feature's stored values and their rows' targets."""
    all_targets = []
    groups = [[] for _ in range(0, width, INPUTS_PER_GROUP)]
    for chunk in (chunk for batch in sample for chunk in slice_batch(batch, STEP_ROWS)):
        entries, targets = SparseEntries.of(chunk), narrowed(chunk["target"].to_numpy())
        group_ids, local_ids = map(
            narrowed, np.divmod(entries.inputs, INPUTS_PER_GROUP)
        )
        for group, indices in zip(groups, _members(group_ids, len(groups))):
            group.append(
                (
                    local_ids[indices],
                    entries.values[indices],
                    targets[entries.rows[indices]],
                )
            )
        all_targets.append(targets)

    def iter_features() -> Iterator[tuple[np.ndarray, ...]]:
        for group in groups:
            local_ids, values, targets = map(np.concatenate, zip(*group))
            yield from (
                (values[indices], targets[indices])
                for indices in _members(local_ids, INPUTS_PER_GROUP)
            )

    return np.concatenate(all_targets), islice(iter_features(), width)


class Bins(NamedTuple):
    """Each feature's sorted `thresholds`, padded with infinity to a power-of-two length, and default bin (`usual`)."""

    thresholds: np.ndarray
    usual: np.ndarray

    @classmethod
    def of_sample(
        cls,
        sample: Iterable[pa.RecordBatch],
        class_weights: Sequence[float],
        numeric: int,
        width: int,
        count: int,
    ) -> Bins:
        """Discretize each feature into at most `count` bins. A term's default bin is the one containing 0 (absent)."""
        targets, features = _group_by_input(sample, width)
        weights = np.asarray(class_weights)
        total_weight = weights[targets].sum()
        thresholds = np.full((width, 1 << (count - 1).bit_length()), np.inf)
        default_bins = np.zeros(width, np.min_scalar_type(count - 1))
        for feature, (values, feature_targets) in enumerate(features):
            value_weights = weights[feature_targets]
            if len(values) < len(targets):
                values = np.append(values, 0.0)
                value_weights = np.append(
                    value_weights, total_weight - value_weights.sum()
                )
            distinct_values, value_ids = np.unique(values, return_inverse=True)
            splits = _compute_quantile_thresholds(
                distinct_values, np.bincount(value_ids, value_weights), count
            )
            thresholds[feature, : len(splits)] = splits
            default_bins[feature] = np.bincount(
                np.searchsorted(splits, values if feature < numeric else [0.0])
            ).argmax()
        return cls(thresholds, default_bins)

    @classmethod
    def common_to(cls, bins_per_fit: Sequence[Bins], numeric: int) -> Bins:
        """Merge the thresholds of several fits into common bins, each contained in a single bin of every fit."""
        merged_splits = [
            np.unique(splits[np.isfinite(splits)])
            for splits in np.hstack([bins.thresholds for bins in bins_per_fit])
        ]
        max_splits = max(map(len, merged_splits))
        first = bins_per_fit[0]
        thresholds = np.full((len(merged_splits), 1 << max_splits.bit_length()), np.inf)
        default_bins = np.zeros(len(merged_splits), np.min_scalar_type(max_splits))
        for feature, splits in enumerate(merged_splits):
            thresholds[feature, : len(splits)] = splits
            default_bins[feature] = splits.searchsorted(
                first.thresholds[feature, first.usual[feature]]
                if feature < numeric
                else 0.0
            )
        return cls(thresholds, default_bins)

    def around(self, common_bins: Bins) -> np.ndarray:
        """Return a lookup table from (feature, common bin) to the bin of this fit that contains it."""
        upper_bounds = common_bins.thresholds[
            :, : np.isfinite(common_bins.thresholds).sum(axis=1).max() + 1
        ]
        return narrowed(
            np.array(list(map(np.searchsorted, self.thresholds, upper_bounds)))
        )

    def numbers(self, entries: SparseEntries) -> np.ndarray:
        """Return each entry's bin index (the number of thresholds it exceeds), using a vectorized binary search."""
        padded_length = self.thresholds.shape[1]
        flat_thresholds = self.thresholds.ravel()
        positions = entries.inputs * padded_length
        step = padded_length // 2
        while step:
            positions += step * (
                entries.values > flat_thresholds[step - 1 :].take(positions)
            )
            step //= 2
        return (positions & (padded_length - 1)).astype(self.usual.dtype)


class BinnedBlock(NamedTuple):
    """A block of binned rows in compressed sparse column (CSC) layout.

    `starts[i]` is the offset into `rows` and `bins` of the entries where feature i is outside its default bin.
    `bins` holds the bins common to all fits; each fit maps them to its own with the `own_bins` lookup table.
    """

    key_hashes: np.ndarray
    folds: np.ndarray
    targets: np.ndarray
    usual: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    bins: np.ndarray
    own_bins: np.ndarray | None = None

    def is_at_most(self, feature: int, fit_bin: int) -> np.ndarray:
        """Return a mask of the rows where `feature` falls in or below the fit's bin `fit_bin`."""
        max_common_bin = (
            int(self.own_bins[feature].searchsorted(fit_bin, side="right")) - 1
        )
        mask = np.full(len(self.targets), self.usual[feature] <= max_common_bin)
        span = slice(*self.starts[feature : feature + 2])
        mask[self.rows[span].astype(np.intp)] = self.bins[span] <= max_common_bin
        return mask

    def listed(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated `rows` and `bins` of the given features, which must be in ascending order."""
        starts = self.starts[features]
        stops = self.starts[features + 1]
        gaps = np.flatnonzero(starts[1:] != stops[:-1])
        spans = list(
            map(
                slice,
                [starts[0], *starts[gaps + 1].tolist()],
                [*stops[gaps].tolist(), stops[-1]],
            )
        )
        return np.concatenate([self.rows[span] for span in spans]), np.concatenate(
            [self.bins[span] for span in spans]
        )


def _serialize_block(block: BinnedBlock) -> Iterator[pa.RecordBatch]:
    features = np.flatnonzero(np.diff(block.starts)).astype(np.int32)
    offsets = np.append(block.starts[features], block.starts[-1]).astype(np.int32)

    def to_binary_array(values: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(features), buffers)

    feature_batch = pa.record_batch(
        {
            "input": features,
            "rows": to_binary_array(block.rows),
            "bins": to_binary_array(block.bins),
        }
    )
    yield from slice_batch(feature_batch, INPUTS_PER_GROUP)
    footer = pickle.dumps(
        (block.key_hashes, block.folds, block.targets, block.usual), 5
    )
    yield pa.record_batch(
        {"input": [_END_OF_BLOCK], "rows": [footer], "bins": [b""]},
        feature_batch.schema,
    )


def _concatenated_buffer(values: pa.Array) -> pa.Buffer:
    """Return a zero-copy view of all binary values as one contiguous buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ].tolist()
    return data[start:stop]


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[BinnedBlock]:
    """Deserialize the blocks in one partition of `binned`. Features filtered out by `only_inputs` have no entries."""
    pending = []
    for batch in batches:
        start = 0
        for footer_index in np.flatnonzero(
            batch["input"].to_numpy() == _END_OF_BLOCK
        ).tolist():
            block_parts = [
                part for part in (*pending, batch[start:footer_index]) if len(part)
            ]
            *row_arrays, default_bins = pickle.loads(
                batch["rows"][footer_index].as_buffer()
            )
            lengths = np.zeros(len(default_bins) + 1, np.intp)
            for part in block_parts:
                lengths[part["input"].to_numpy() + 1] = (
                    pc.binary_length(part["rows"]).to_numpy() // 2
                )
            rows, bins = (
                b"".join(_concatenated_buffer(part[name]) for part in block_parts)
                for name in ("rows", "bins")
            )
            pending, block_parts, start = [], [], footer_index + 1
            entry_arrays = np.frombuffer(rows, np.uint16), np.frombuffer(
                bins, default_bins.dtype
            )
            yield BinnedBlock(
                *row_arrays, default_bins, lengths.cumsum(), *entry_arrays
            )
        pending.append(batch[start:])


def only_inputs(blocks_df: DataFrame, is_needed: np.ndarray) -> DataFrame:
    """Filter the blocks from `binned` to the features that a pass needs."""
    byte_mask = lit(np.append(True, is_needed).tobytes())
    return (
        blocks_df
        if is_needed.all()
        else blocks_df.filter(
            byte_mask.substr(col("input") + 2, lit(1)) == lit(b"\x01")
        )
    )


def _build_binned_blocks(
    batches: Iterator[pa.RecordBatch], bins: Bins
) -> Iterator[pa.RecordBatch]:
    width = len(bins.usual)

    def flush_block(chunks: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        key_hashes, folds, targets, rows, features, bin_indices = map(
            np.concatenate, zip(*chunks)
        )
        chunks.clear()
        starts = np.append(0, np.cumsum(np.bincount(features, minlength=width)))
        order = np.argsort(features, kind="stable")
        return _serialize_block(
            BinnedBlock(
                key_hashes,
                folds,
                targets,
                bins.usual,
                starts,
                rows[order],
                bin_indices[order],
            )
        )

    chunks, row_count, entry_count = [], 0, 0
    for chunk in (
        chunk for batch in batches for chunk in slice_batch(batch, STEP_ROWS)
    ):
        if row_count + len(chunk) > BLOCK_ROWS or entry_count > BLOCK_ENTRIES:
            yield from flush_block(chunks)
            row_count, entry_count = 0, 0
        entries = SparseEntries.of(chunk)
        bin_indices = bins.numbers(entries)
        non_default = np.flatnonzero(bin_indices != bins.usual[entries.inputs])
        rows = (entries.rows[non_default] + row_count).astype(np.uint16)
        features = entries.inputs[non_default].astype(np.min_scalar_type(width))
        row_arrays = (
            chunk[name].to_numpy().copy() for name in ("key_hash", "fold", "target")
        )
        chunks.append((*row_arrays, rows, features, bin_indices[non_default]))
        row_count = row_count + len(chunk)
        entry_count = entry_count + len(non_default)
    if chunks:
        yield from flush_block(chunks)


def _compute_bins(
    source: RowBlocks, max_bins: int, subsets: Sequence[TrainingSubset]
) -> list[Bins]:
    """Compute each fit's bins, excluding its held-out rows to avoid leakage. All fits are sampled in a single pass."""
    numeric, width = source.numeric, source.width

    def compute_partition_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            fit_id = first_batch["fit"][0].as_py()
            bins = Bins.of_sample(
                chain([first_batch], batches),
                subsets[fit_id].class_weights,
                numeric,
                width,
                max_bins,
            )
            yield packed((fit_id, tuple(bins)))

    def is_in_sample(subset: TrainingSubset) -> Column:
        is_hash_sampled = pmod("key_hash", lit(sum(subset.class_rows))) < max(
            THRESHOLD_SAMPLE_ROWS, max_bins**2
        )
        return is_hash_sampled & (col("fold") != subset.held_out)

    fit_ids = array_compact(
        array(
            *(
                when(is_in_sample(subset), fit_id)
                for fit_id, subset in enumerate(subsets)
            )
        )
    )
    samples_df = source.rows.filter(any_of(map(is_in_sample, subsets))).withColumn(
        "fit", explode(fit_ids)
    )
    sorted_df = samples_df.repartitionById(len(subsets), "fit").sortWithinPartitions(
        "key_hash"
    )
    bins_by_fit = dict(
        unpack_values(
            sorted_df.mapInArrow(compute_partition_bins, PACKED_SCHEMA).toArrow()
        )
    )
    return [Bins(*bins_by_fit[fit_id]) for fit_id in range(len(subsets))]


def binned(
    source: RowBlocks, max_bins: int, subsets: Sequence[TrainingSubset]
) -> tuple[DataFrame, tuple[Bins, list[Bins]]]:
    """Return all rows as serialized blocks for `read_blocks`, along with the common bins and each subset's bins."""
    bins_per_fit = _compute_bins(source, max_bins, subsets)
    common_bins = Bins.common_to(bins_per_fit, source.numeric)
    return source.rows.mapInArrow(
        lambda batches: _build_binned_blocks(batches, common_bins), _BINNED_SCHEMA
    ), (common_bins, bins_per_fit)
