"""Skew-tolerant aggregations and joins using only built-in functions. A hot key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from vulnlake.session import checkpoint_to_shared_dir, get_parallelism

# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast at 32 MB of values.
BLOOM_WORDS = 1 << 21

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def _with_salt(df: DataFrame, salt_source_column: str) -> DataFrame:
    return df.withColumn(
        "salt",
        pmod(xxhash64(salt_source_column), lit(get_parallelism(df.sparkSession))),
    )


def with_group_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    salt_source_column: str,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add group-level aggregates to each row, each specified as (`F.sum`, `F.min` or `F.max`, value).

    Groups are salted by a hash of `salt_source_column`, so the final merge sees only one partial aggregate per salt.
    """
    salted_df = _with_salt(df, salt_source_column)
    group_window = Window.partitionBy(*group_keys)
    partial_df = salted_df.groupBy(*group_keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    merged_df = partial_df.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted_df.join(merged_df, [*group_keys, "salt"]).drop("salt")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_source_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of any size with one row per key, replicating each row only to the salts that need it."""
    salted_df = _with_salt(df, salt_source_column)
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], how).drop("salt")


def split_by_bloom_filter(
    df: DataFrame, row_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose 64-bit hash may be in `hashes_df` and rows whose hash is not.

    The filter's size is bounded, so its false positive rate keeps rising beyond roughly ten million hashes.
    """

    def word_index(hash_value: Column) -> Column:
        return pmod(hash_value, lit(BLOOM_WORDS))

    def bit_mask(hash_value: Column) -> Column:
        one = lit(1).cast("bigint")
        bit_a, bit_b, bit_c = (
            call_function("shiftleft", one, shiftright(hash_value, shift).cast("int"))
            for shift in (40, 46, 52)
        )
        return bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)

    member_hash = hashes_df[0]
    bloom_df = checkpoint_to_shared_dir(
        hashes_df.groupBy(word_index(member_hash).alias("word")).agg(
            bit_or(bit_mask(member_hash)).alias("bits")
        )
    )
    might_contain = (bloom_df["word"] == word_index(row_hash)) & (
        bloom_df["bits"].bitwiseAND(bit_mask(row_hash)) == bit_mask(row_hash)
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi"), df.join(
        broadcast(bloom_df), might_contain, "left_anti"
    )


def get_first_row_per_group(
    keyed_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Given (group, row), unpack each group's row with the smallest ID. Nulls sort last; text hashes break ties."""
    row = col("row")
    sort_key = struct(
        row[id_column].isNull(), row[id_column], xxhash64(row[text_column])
    )
    return (
        keyed_df.groupBy("group")
        .agg(min_by(row, sort_key).alias("row"))
        .select("row.*")
    )
