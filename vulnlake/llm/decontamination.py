"""Benchmark decontamination: find documents that contain a benchmark item, including partial and fuzzy matches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    concat,
    explode,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from vulnlake.errors import InputError
from vulnlake.llm.batches import make_block_udf, sanitise_text
from vulnlake.llm.qgram_filter import PassageIndex, MatchTolerance, overlapping_parts
from vulnlake.session import checkpoint_to_shared_dir

# Maximum number of benchmark characters to broadcast and index at once.
SHARD_CHARS = 4_000_000
PARTS_PER_SHARD = 64
SEARCH_BLOCK_BYTES = 1 << 20


def _split_long_items(
    items_df: DataFrame, shard_chars: int, tolerance: MatchTolerance
) -> DataFrame:
    """Split items of at least half the shard size into overlapping chunks small enough to distribute evenly."""
    chunk_chars = max(shard_chars // PARTS_PER_SHARD, 2 * (tolerance.window + 2))
    if chunk_chars >= shard_chars // 2:
        raise InputError(
            f"A shard of {shard_chars} characters is too small for windows of {tolerance.window}."
        )
    split_into_chunks = partial(
        overlapping_parts, part_chars=chunk_chars, tolerance=tolerance
    )
    chunks = make_block_udf(lambda: split_into_chunks, "array<string>")("text")
    is_long = char_length("text") >= shard_chars // 2
    chunks_df = items_df.filter(is_long).select("item_id", explode(chunks))
    return checkpoint_to_shared_dir(
        items_df.filter(~is_long).union(chunks_df).distinct()
    )


def _iter_shards(
    items_df: DataFrame, shard_chars: int, tolerance: MatchTolerance
) -> Iterator[pa.Table]:
    """Hash-partition the items into shards, increasing the shard count until none exceeds `shard_chars`."""
    length = char_length("text") + 1
    total_chars, max_length = items_df.agg(F.sum(length), F.max(length)).first()
    if (max_length or 0) > shard_chars // 2:
        return _iter_shards(
            _split_long_items(items_df, shard_chars, tolerance), shard_chars, tolerance
        )
    num_shards = (total_chars or 0) // shard_chars + 1
    while True:
        shard_key = pmod(xxhash64("item_id", "text"), lit(num_shards))
        if (
            num_shards == 1
            or items_df.groupBy(shard_key)
            .agg(F.sum(length).alias("n"))
            .filter(col("n") > shard_chars)
            .isEmpty()
        ):
            return (
                items_df.filter(shard_key == shard_idx).toArrow()
                for shard_idx in range(num_shards)
            )
        num_shards += num_shards // 4 + 1


def _find_shard_leaks(
    items_df: DataFrame, shard: pa.Table, tolerance: MatchTolerance, text: Column
) -> Column:
    broadcast_shard = items_df.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in shard.columns]
    )
    id_type = items_df.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id: {id_type}, edits: bigint, coverage: double, start: bigint, end: bigint>>"
    return make_block_udf(
        lambda: PassageIndex(*broadcast_shard.value, tolerance),
        return_type,
        SEARCH_BLOCK_BYTES,
    )(text)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_column: str = "text",
    tolerance: MatchTolerance = MatchTolerance(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return (row, leaks) per document: a struct of its columns and an array of the benchmark items found in it.

    `benchmark_df` must have the columns (item_id, text). Matching ignores case, punctuation and whitespace. Each leak
    reports the minimum `edits` over the matching windows, their `coverage` of the item, and the character span from
    `start` to `end`, which is accurate to within the edits.

    Documents are searched in full, regardless of length. Null or empty documents have no leaks, null and too-short
    items are skipped, duplicate items count once, and an empty benchmark gives no leaks. Rows are evaluated
    independently, so IDs, duplicate rows and other columns do not affect the result.

    Documents are not shuffled. A benchmark larger than `shard_chars` takes one pass per shard. Items of at least half
    the shard size are split into overlapping chunks, and each matching chunk is a separate leak with the item's ID.
    """
    items_df = benchmark_df.select(
        "item_id", sanitise_text("text").alias("text")
    ).distinct()
    result_df = docs_df.select(struct("*").alias("row"))
    for shard_idx, shard in enumerate(_iter_shards(items_df, shard_chars, tolerance)):
        leaks = _find_shard_leaks(
            items_df, shard, tolerance, sanitise_text(col("row")[text_column])
        )
        if shard_idx:
            result_df = checkpoint_to_shared_dir(result_df)
            leaks = concat("leaks", leaks)
        result_df = result_df.select("row", leaks.alias("leaks"))
    return result_df


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_column: str = "text",
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a benchmark item, preserving all columns."""
    return (
        find_leaks(docs_df, benchmark_df, text_column, tolerance)
        .filter(size("leaks") == 0)
        .select("row.*")
    )
