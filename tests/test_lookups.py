"""Tests for the broadcast and shuffle paths of the skew-safe lookup join.

A third of the input rows share one hot key, and another third have a null key.
"""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tests.support import assert_same_rows, get_query_plan, collect_rows
from vulnlake.operators.lookups import MAX_BROADCAST_BYTES, skew_safe_lookup_join

NUM_ENTRIES = 500


@pytest.fixture(scope="module")
def rows(spark):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 900)
    return spark.range(6000, numPartitions=8).withColumn("key", join_key)


@pytest.fixture(scope="module")
def entries(spark):
    return spark.range(NUM_ENTRIES).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("max_rows", [NUM_ENTRIES, NUM_ENTRIES - 1])
def test_broadcast_and_shuffle_paths_match_plain_join(rows, entries, how, max_rows):
    joined_df = skew_safe_lookup_join(rows, entries, ["key"], how, max_rows)
    assert ("SortMergeJoin" in get_query_plan(joined_df)) == (max_rows < NUM_ENTRIES)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(rows.join(entries, "key", how))
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    rows, entries, hot_key
):
    joined_df = skew_safe_lookup_join(
        rows, entries, ["key"], "left", max_rows=0
    ).withColumn("task", spark_partition_id())
    rows_per_partition = Counter(
        row["task"] for row in collect_rows(joined_df) if row["key"] == hot_key
    )
    assert max(rows_per_partition.values()) < 0.2 * rows_per_partition.total()


@pytest.mark.parametrize("excess", [0, 1])
def test_lookup_over_byte_limit_is_not_broadcast(rows, entries, excess):
    wide_lookup_df = entries.withColumn(
        "advice", repeat(lit("x"), MAX_BROADCAST_BYTES // NUM_ENTRIES + excess)
    )
    assert (
        "SortMergeJoin"
        in get_query_plan(skew_safe_lookup_join(rows, wide_lookup_df, ["key"]))
    ) == bool(excess)
