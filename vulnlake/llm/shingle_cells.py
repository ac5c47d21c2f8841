"""Blocking for set similarity joins: any two similar shingle sets share a cell, and most sets are assigned to none.

Shingles are globally ordered, rarest first. Two similar sets share most of their shingles, so their first shared
shingle falls in the prefix of both (prefix filtering; Chaudhuri et al., 2006). A shingle's cell ID is the minimum key
of the sets that contain it. Shingles shared by the same sets therefore map to one cell, and a set whose prefix has
only unique shingles gets no cell. Shingles are packed for the shuffle as one binary value per block and bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline

from vulnlake.llm.batches import (
    BLOCK_BYTES,
    to_binary_array,
    to_byte_buffer,
    to_struct_lists,
    blocks,
    slice_by_size,
    run_offsets,
)
from vulnlake.llm.shingles import ShingleSets
from vulnlake.session import checkpoint_to_shared_dir

# To avoid bucket skew, shingles that repeat within blocks and reach COMMON_FROM sets in total are ranked through a
# bounded broadcast list instead of a shuffle. The contents of the list affect the ordering but never the result.
REPEATS_IN_BLOCK = 3
COMMON_FROM = 512
MAX_COMMON = 1_000_000
SHINGLES_PER_BUCKET = 1_000_000
MIN_BUCKET_BITS = 8

# Shingle count per set key, frequency level and cell. Sentinel levels store the set size and the number of truncated
# hash collisions within the set; colliding shingles are treated as shared with every other set.
_CELL_COUNT_DTYPE = np.dtype(
    [("key", "<i8"), ("level", "i1"), ("cell", "<i8"), ("count", "<i4")]
)
_SIZE_LEVEL = -1
_COMMON_LEVEL = 64
_CLASH_LEVEL = 127


def _summarize_batches(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in slice_by_size(to_byte_buffer(batch["text"])[1], BLOCK_BYTES):
            block = batch[block_slice]
            sets = ShingleSets.of(block["text"], words)
            docs = to_struct_lists(
                [0, len(block)],
                id=block["id"],
                digest=block["digest"],
                key=sets.keys,
                size=sets.sizes,
            )
            sets = sets.distinct()
            order = np.argsort(sets.values)
            runs = run_offsets(sets.values[order])
            frequencies = np.diff(runs)
            cells = np.minimum.reduceat(sets.holders()[order], runs[:-1])
            is_frequent = frequencies >= REPEATS_IN_BLOCK
            shingles = sets.values[order[runs[:-1][is_frequent]]].view(np.int64)
            repeats = to_struct_lists(
                [0, len(shingles)],
                shingle=shingles,
                holders=frequencies[is_frequent],
                cell=cells[is_frequent],
            )
            yield pa.record_batch({"docs": docs, "repeats": repeats})


def summarize_shingles(texts_df: DataFrame, words: int) -> DataFrame:
    """Summarize (id, digest, text) as one row per block: set keys and sizes in `docs`, repeated shingles in `repeats`."""
    id_type = texts_df.schema["id"].dataType.simpleString()
    schema = f"""docs array<struct<id: {id_type}, digest: bigint, key: bigint, size: bigint>>,
        repeats array<struct<shingle: bigint, holders: bigint, cell: bigint>>"""
    return checkpoint_to_shared_dir(
        texts_df.mapInArrow(partial(_summarize_batches, words), schema)
    )


def _find_frequent_shingles(
    summary_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the frequent shingles sorted by hash, with their frequency levels and cells."""
    by_shingle = summary_df.select(inline("repeats")).groupBy("shingle")
    totals_df = by_shingle.agg(
        F.sum("holders").alias("holders"), F.min("cell").alias("cell")
    )
    frequent_df = (
        totals_df.filter(col("holders") >= COMMON_FROM)
        .orderBy(desc("holders"), "shingle")
        .limit(MAX_COMMON)
    )
    shingles, frequencies, cells = (
        column.to_numpy() for column in frequent_df.toArrow().columns
    )
    order = np.argsort(shingles.view(np.uint64))
    return (
        shingles.view(np.uint64)[order],
        _COMMON_LEVEL + np.log2(frequencies[order]).astype(np.int8),
        cells[order],
    )


def _pack_cell_counts(
    keys: np.ndarray,
    levels: np.ndarray | int,
    cells: np.ndarray | int,
    counts: np.ndarray | int,
):
    records = np.empty(len(keys), _CELL_COUNT_DTYPE)
    records["key"], records["level"], records["cell"], records["count"] = (
        keys,
        levels,
        cells,
        counts,
    )
    return records


def _merged(shares: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
    """Aggregate cell counts into one record per (key, level, cell), sorted by those fields."""
    shares = shares[np.lexsort((shares["cell"], shares["level"], shares["key"]))]
    starts = run_offsets(shares["key"], shares["level"], shares["cell"])[:-1]
    merged = shares[starts]
    merged["count"] = reducer.reduceat(shares["count"], starts)
    return merged


def _packed(buckets: np.ndarray, **columns: np.ndarray | None) -> pa.RecordBatch:
    """Return one row per bucket, with that bucket's slice of each column packed into a binary value."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    runs = run_offsets(buckets[order])
    empty_column = to_binary_array(np.empty(0, np.uint8), np.zeros_like(runs))
    packed_columns = {
        name: empty_column if values is None else to_binary_array(values[order], runs)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[runs[:-1]]].astype(np.int64), **packed_columns}
    )


def _unpack_column(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return np.concatenate([to_byte_buffer(chunk)[0] for chunk in column.chunks]).view(
        dtype
    )


def _bucket_shingles(
    words: int, bits: int, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by their leading hash bits, keeping the next 32 as a tag. Bucket already known counts by set key."""
    common_shingles, levels, cells = common.value
    for block in (block for batch in batches for block in blocks(batch["text"])):
        sets = ShingleSets.of(block, words).distinct()
        keys = sets.holders()
        indices = np.searchsorted(common_shingles, sets.values)
        is_common = (indices < len(common_shingles)) & (
            np.append(common_shingles, np.uint64(0))[indices] == sets.values
        )
        indices = indices[is_common]
        known_counts = [_pack_cell_counts(sets.keys, _SIZE_LEVEL, 0, sets.sizes)]
        known_counts.append(
            _pack_cell_counts(keys[is_common], levels[indices], cells[indices], 1)
        )

        keys = keys[~is_common]
        truncated_hashes = sets.values[~is_common] >> np.uint64(32 - bits)
        collision_keys = keys[1:][
            (truncated_hashes[1:] == truncated_hashes[:-1]) & (keys[1:] == keys[:-1])
        ]
        cell_counts = _merged(
            np.concatenate(
                [
                    *known_counts,
                    _pack_cell_counts(collision_keys, _CLASH_LEVEL, collision_keys, 1),
                ]
            )
        )
        yield _packed(
            truncated_hashes >> np.uint64(32),
            tags=truncated_hashes.astype(np.uint32),
            keys=keys,
            shares=None,
        )
        yield _packed(
            cell_counts["key"] % (1 << bits), tags=None, keys=None, shares=cell_counts
        )


def _count_shared_shingles(bits: int, bucket: pa.Table) -> pa.Table:
    """Count each set's shingles in this bucket that also occur in other sets. Duplicate sets count once."""
    tags = _unpack_column(bucket["tags"], np.uint32)
    keys = _unpack_column(bucket["keys"], np.int64)
    indexed_tags = np.sort(
        tags.astype(np.uint64) << np.uint64(32) | np.arange(len(tags), dtype=np.uint64)
    )
    run_lengths = np.diff(run_offsets(indexed_tags >> np.uint64(32)))
    repeat_indices = indexed_tags[np.repeat(run_lengths > 1, run_lengths)].astype(
        np.uint32
    )
    repeat_indices = repeat_indices[
        np.lexsort((keys[repeat_indices], tags[repeat_indices]))
    ]
    repeat_indices = repeat_indices[
        run_offsets(tags[repeat_indices], keys[repeat_indices])[:-1]
    ]

    keys = keys[repeat_indices]
    runs = run_offsets(tags[repeat_indices])
    frequencies = np.repeat(np.diff(runs), np.diff(runs))
    cells = np.repeat(keys[runs[:-1]], np.diff(runs))
    shared_counts = _pack_cell_counts(keys, np.log2(frequencies), cells, 1)[
        frequencies > 1
    ]
    cell_counts = np.concatenate(
        [
            _merged(shared_counts),
            _merged(_unpack_column(bucket["shares"], _CELL_COUNT_DTYPE), np.maximum),
        ]
    )
    return pa.table(_packed(cell_counts["key"] % (1 << bits), shares=cell_counts))


def _select_prefix_cells(threshold: Fraction, bucket: pa.Table) -> pa.Table:
    """Select each set's prefix cells: those where enough shingles remain to reach the similarity threshold."""
    cell_counts = _merged(_unpack_column(bucket["shares"], _CELL_COUNT_DTYPE))
    runs = run_offsets(cell_counts["key"])
    counts = cell_counts["count"].astype(np.int64)
    sizes = np.repeat(counts[runs[:-1]], np.diff(runs))
    cumulative_counts = np.cumsum(counts)
    remaining = (
        np.repeat(cumulative_counts[runs[1:] - 1], np.diff(runs))
        - cumulative_counts
        + counts
    )
    in_prefix = (cell_counts["level"] != _SIZE_LEVEL) & (
        threshold.denominator * remaining >= threshold.numerator * sizes
    )
    columns = {
        "cell": cell_counts["cell"],
        "key": cell_counts["key"],
        "size": sizes,
        "rest": remaining,
    }
    members = pa.table({name: values[in_prefix] for name, values in columns.items()})
    distinct_members = members.group_by(
        ["cell", "key", "size"], use_threads=False
    ).aggregate([("rest", "max")])
    return distinct_members.rename_columns({"rest_max": "rest"})


def assign_cell_members(
    texts_df: DataFrame, summary_df: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return (cell, key, size, rest) per cell member. `rest` bounds the overlap of two sets whose first shared cell is `cell`."""
    spark = texts_df.sparkSession
    total_shingles = (
        summary_df.select(inline("docs")).agg(F.sum("size")).first()[0] or 0
    )
    bits = max(MIN_BUCKET_BITS, (total_shingles // SHINGLES_PER_BUCKET).bit_length())
    common = spark.sparkContext.broadcast(_find_frequent_shingles(summary_df))
    return (
        texts_df.select("text")
        .mapInArrow(
            partial(_bucket_shingles, words, bits, common),
            "bucket bigint, tags binary, keys binary, shares binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _count_shared_shingles(bits, bucket),
            "bucket bigint, shares binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _select_prefix_cells(threshold, bucket),
            "cell long, key long, size long, rest long",
        )
    )
