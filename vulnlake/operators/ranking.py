"""Skew-safe ranking within groups, where one group may hold a third of all rows.

A plain window shuffles an entire group to one task. `newest` and `top_k` avoid this by reducing each
group before the shuffle. `numbered`, `shuffled` and `add_running_sums` split each group into ordered
buckets, run a window per bucket, and add the totals of the preceding buckets as an offset.

The bucketed operators read their input more than once; checkpoint it first if it is expensive to compute.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from vulnlake.functions.columns import complex_literal
from vulnlake.session import checkpoint_to_shared_dir, get_parallelism

# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
BUCKETS_PER_TASK = 8
_BUCKET_COLUMN = "_slice"


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest `order` values per key. Each task shuffles only one row per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*rows.columns)


def top_k(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number as `place`.

    Each task shuffles only its local top `k` per group, as long as `k` is within Spark's
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    if not by:
        rows = rows.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def _bucket_count(rows: DataFrame) -> int:
    return BUCKETS_PER_TASK * get_parallelism(rows.sparkSession)


def _bucket_by_quantiles(rows: DataFrame, column: str) -> DataFrame:
    """Bucket a numeric column by approximate quantiles. Boundaries are fixed up front, so retries are deterministic."""
    num_buckets = _bucket_count(rows)
    boundaries = rows.approxQuantile(
        column,
        [step / num_buckets for step in range(1, num_buckets)],
        0.5 / num_buckets,
    )
    splits = sorted({float("-inf"), 0.0, *boundaries, float("inf")})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=_BUCKET_COLUMN
    ).transform(rows)
    return bucketed_df.withColumn(_BUCKET_COLUMN, col(_BUCKET_COLUMN).cast("int"))


def _add_bucketed_running_sums(
    bucketed_df: DataFrame,
    by: Sequence[str],
    bucket_order: Sequence[str],
    row_order: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add `<column>_so_far` and `<column>_total` to rows whose groups are bucketed by `bucket_order`."""
    bucket_key = [*by, *bucket_order]
    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy(*bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(*row_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_key)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *bucket_key,
            *(
                coalesce(F.sum(name).over(offset_window), lit(0)).alias(
                    f"{name}_offset"
                )
                for name in sum_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_columns
            ),
        )
    )
    bucket_sums_df = bucketed_df.repartition(
        get_parallelism(bucketed_df.sparkSession), *bucket_key
    ).withColumns(
        {f"{name}_in_slice": F.sum(name).over(bucket_window) for name in sum_columns}
    )
    # The window leaves the rows partitioned and sorted by bucket, so a sort-merge join shuffles only the offsets.
    return bucket_sums_df.join(offsets_df.hint("merge"), bucket_key).select(
        *(name for name in bucketed_df.columns if name != _BUCKET_COLUMN),
        *(
            (col(f"{name}_offset") + col(f"{name}_in_slice")).alias(f"{name}_so_far")
            for name in sum_columns
        ),
        *(f"{name}_total" for name in sum_columns),
    )


def add_running_sums(
    rows: DataFrame, by: Sequence[str], order: str, sum_columns: Sequence[str]
) -> DataFrame:
    """Add a running sum `<column>_so_far` and a group total `<column>_total` for each of `sum_columns`.

    Rows are summed in ascending `order`, which must be a numeric column that is unique within each group.
    """
    return _add_bucketed_running_sums(
        _bucket_by_quantiles(rows, order), by, [_BUCKET_COLUMN], [order], sum_columns
    )


def _add_bucketed_row_numbers(
    bucketed_df: DataFrame,
    by: Sequence[str],
    bucket_order: Sequence[str],
    row_order: Sequence[str],
) -> DataFrame:
    numbered_df = _add_bucketed_running_sums(
        bucketed_df.withColumn("_row", lit(1)), by, bucket_order, row_order, ["_row"]
    )
    return numbered_df.drop("_row").withColumnsRenamed(
        {"_row_so_far": "place", "_row_total": "group_rows"}
    )


def numbered(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    slice_on: str | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as `place` and the group size as `group_rows`.

    `slice_on` is the high-cardinality numeric order column to bucket on, by default the first. Order
    columns before it must have low cardinality. Neither they nor the group columns may be null.
    """
    slice_on = slice_on or order[0]
    split_index = list(order).index(slice_on)
    return _add_bucketed_row_numbers(
        _bucket_by_quantiles(rows, slice_on),
        by,
        [*order[:split_index], _BUCKET_COLUMN],
        order[split_index:],
    )


def add_global_row_numbers(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number rows like `numbered`, but as a single group and with order columns of any type.

    The checkpoint pins the sampled range partition boundaries.
    """
    bucketed_df = checkpoint_to_shared_dir(
        rows.repartitionByRange(*order).withColumn(_BUCKET_COLUMN, spark_partition_id())
    )
    return _add_bucketed_row_numbers(bucketed_df, [], [_BUCKET_COLUMN], order)


def _number_partition_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number a partition's sorted keys within each run of equal keys (`place`) and flag the first run (`leads`)."""
    last_key, rows_seen, last_run_start = None, 0, 0
    for keys in (batch.to_numpy(zero_copy_only=False) for batch in batches):
        positions = np.arange(rows_seen, rows_seen + len(keys))
        is_new_key = np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        run_starts = np.maximum.accumulate(
            np.where(is_new_key, positions, last_run_start)
        )
        last_key = keys[-1]
        rows_seen = rows_seen + len(keys)
        last_run_start = run_starts[-1]
        yield pa.StructArray.from_arrays(
            [positions - run_starts + 1, run_starts == 0], ["place", "leads"]
        )


def sort_with_row_numbers(
    rows: DataFrame, by: str, order: Sequence[Column | str]
) -> DataFrame:
    """Return checkpointed rows sorted by group and row number (`place`). `by` must be a single non-null column.

    Wide rows are shuffled once, by a range sort that splits large groups across partitions. A window would shuffle
    them again, so each partition is numbered locally and one offset per partition continues a group that spans several.
    """
    sorted_df = rows.repartitionByRange(by, *order).sortWithinPartitions(by, *order)
    run_info = arrow_udf(
        _number_partition_rows, "struct<place: bigint, leads: boolean>"
    ).asNondeterministic()(by)
    bucketed_df = checkpoint_to_shared_dir(
        sorted_df.withColumns({"_run": run_info, _BUCKET_COLUMN: spark_partition_id()})
    )
    partition_bounds = sorted(
        bucketed_df.groupBy(_BUCKET_COLUMN)
        .agg(F.min(by), F.max(struct(by, "_run.place")))
        .collect()
    )
    partition_offsets = [0] * (partition_bounds[-1][0] + 1 if partition_bounds else 0)
    group_counts = Counter()
    for partition_id, first_group, (last_group, last_group_count) in partition_bounds:
        partition_offsets[partition_id] = group_counts[first_group]
        group_counts[last_group] += last_group_count
    offset = when(
        col("_run.leads"),
        get(complex_literal(partition_offsets, "array<bigint>"), _BUCKET_COLUMN),
    ).otherwise(0)
    return bucketed_df.select(
        *rows.columns, (col("_run.place") + offset).alias("place")
    )


def shuffled(
    rows: DataFrame, by: Sequence[str], keys: Sequence[str], seed: int
) -> DataFrame:
    """Number rows like `numbered`, in a pseudo-random order that depends only on the seed and the unique keys.

    Rows are ordered by a hash, whose leading bits give evenly sized buckets without a quantile pass.
    """
    bucket_bits = (_bucket_count(rows) - 1).bit_length()
    hashed_df = rows.withColumn("_hash", xxhash64(lit(seed), *keys))
    bucketed_df = hashed_df.withColumn(
        _BUCKET_COLUMN, shiftright("_hash", 64 - bucket_bits)
    )
    return _add_bucketed_row_numbers(
        bucketed_df, by, [_BUCKET_COLUMN], ["_hash", *keys]
    ).drop("_hash")


def take_first_rows(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the first `count` rows ordered by unique numeric keys. Only the keys are shuffled to find the cutoff."""
    if count <= 0:
        return rows.limit(0)
    cutoff_rows = (
        numbered(rows.select(*order), [], order).filter(col("place") == count).collect()
    )
    if not cutoff_rows:
        return rows
    upper_bound = struct(
        *(
            lit(cutoff_rows[0][name]).cast(rows.schema[name].dataType).alias(name)
            for name in order
        )
    )
    return rows.filter(struct(*order) <= upper_bound)
