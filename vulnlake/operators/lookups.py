"""Broadcast lookups that always check the lookup table's size and fall back to another strategy if it is too large."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length, struct
from pyspark.sql.types import BooleanType, NumericType

from vulnlake.operators.counting import count_by
from vulnlake.session import checkpoint_to_shared_dir, get_parallelism

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20


def _variable_width_bytes(df: DataFrame) -> int:
    """Estimate the total bytes in variable-width (non-boolean, non-numeric) columns by casting them to strings."""
    col_names = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, (BooleanType, NumericType))
    ]
    if not col_names:
        return 0
    concatenated = concat_ws("", *(df[name].cast("string") for name in col_names))
    return df.agg(F.sum(octet_length(concatenated))).first()[0] or 0


def skew_safe_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `df` to a narrow lookup table with unique keys, without shuffling a hot key into a single partition.

    A lookup table within `max_rows` and `MAX_BROADCAST_BYTES` is broadcast. Otherwise the join is split. Hot keys
    have more rows than the per-task average, so there are fewer of them than tasks and their lookup rows can still
    be broadcast; the remaining keys use a sort-merge join. Both inputs may be scanned several times.
    """
    join_keys = list(join_keys)
    if (
        lookup_df.count() <= max_rows
        and _variable_width_bytes(lookup_df) <= MAX_BROADCAST_BYTES
    ):
        return df.join(broadcast(lookup_df), join_keys, how)
    # Wrapping the keys in a struct makes the comparison null-safe, so null keys can also be detected as hot.
    key_struct = struct(*join_keys)
    skew_threshold = df.count() / get_parallelism(df.sparkSession)
    key_counts_df = count_by(df, key_struct.alias("_hot_key"), name="_rows")
    hot_keys_df = broadcast(
        checkpoint_to_shared_dir(key_counts_df.filter(col("_rows") > skew_threshold))
    )
    is_hot = key_struct == col("_hot_key")
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    hot_joined_df = df.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, join_keys, how
    )
    return hot_joined_df.union(
        df.join(hot_keys_df, is_hot, "left_anti").join(
            lookup_df.hint("merge"), join_keys, how
        )
    )


def match_in_batches(
    lookup_df: DataFrame, batch_size: int, match_fn: Callable[[list[Row]], DataFrame]
) -> DataFrame:
    """Match rows against patterns or keywords when there is no join key, `batch_size` lookup rows at a time.

    `match_fn` embeds the lookup rows in its query plan as a literal. A table that fits in one batch needs a
    single pass and no shuffle. A larger table is streamed with one checkpointed pass per batch, so no
    plan or task holds more than one batch.
    """
    first_rows = lookup_df.take(batch_size + 1)
    if len(first_rows) <= batch_size:
        return match_fn(first_rows)
    row_iter = lookup_df.toLocalIterator()
    batches = iter(lambda: list(islice(row_iter, batch_size)), [])
    return reduce(
        DataFrame.unionByName,
        (checkpoint_to_shared_dir(match_fn(batch)) for batch in batches),
    )
