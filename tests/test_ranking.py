"""Tests for sliced ranking, exact statistics and sampling on data skewed towards one group."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_same_rows, collect_rows
from vulnlake.operators import ranking, sampling, statistics
from vulnlake.plans.corpus.samples import balanced_shuffled_sample, ratio_sample


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with sparse IDs, some negative and some indistinguishable as doubles."""
    rng = random.Random(4)
    ids = rng.sample(range(-(10**12), 10**12), 1900) + [
        2**62 + offset for offset in range(100)
    ]
    rows = [
        (
            key,
            rng.choice(["hot", "hot", "hot", "warm", f"rare{key % 40}"]),
            rng.randrange(3),
        )
        for key in ids
    ]
    return spark.createDataFrame(rows, "id bigint, label string, level int")


@pytest.mark.parametrize(
    ("by", "order"), [(["label"], ["id"]), ([], ["id"]), (["label"], ["level", "id"])]
)
def test_row_numbers_match_window_function(skewed, by, order):
    window = Window.partitionBy(*by)
    row_number = F.row_number().over(window.orderBy(*order))
    group_size = F.count("*").over(window)
    expected_df = skewed.withColumns({"place": row_number, "group_rows": group_size})
    assert_same_rows(
        collect_rows(ranking.numbered(skewed, by, order, slice_on="id")),
        collect_rows(expected_df),
    )


@pytest.fixture
def small_tasks(spark):
    """Disable shuffle partition coalescing and send each task's rows to Python in many small Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_sort_with_row_numbers_orders_and_numbers_rows(skewed, small_tasks):
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("label").orderBy("level", "id"))
    )
    ranked_df = ranking.sort_with_row_numbers(skewed, "label", ["level", "id"])
    assert ranked_df.collect() == expected_df.orderBy("label", "place").collect()
    assert (
        ranked_df.where("label = 'hot'").select(spark_partition_id()).distinct().count()
        >= 4
    )
    assert ranking.sort_with_row_numbers(skewed.limit(0), "label", ["id"]).isEmpty()


def test_running_sums_match_window_function(skewed):
    window = Window.partitionBy("label")
    running_sum = F.sum("level").over(window.orderBy("id"))
    total = F.sum("level").over(window)
    expected_df = skewed.withColumns(
        {"level_so_far": running_sum, "level_total": total}
    )
    assert_same_rows(
        collect_rows(ranking.add_running_sums(skewed, ["label"], "id", ["level"])),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("order", ["by key", "at random"])
def test_hot_key_is_distributed_across_partitions(skewed, order):
    rank_fn = (
        ranking.numbered if order == "by key" else partial(ranking.shuffled, seed=1)
    )
    ranked_df = rank_fn(skewed, ["label"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(
        row["task"] for row in collect_rows(ranked_df) if row["label"] == "hot"
    )
    assert (
        len(rows_per_task) >= 8
        and max(rows_per_task.values()) < 0.25 * rows_per_task.total()
    )


@pytest.mark.parametrize("count", [0, 1, 1950, 2000, 5000])
def test_take_first_rows_matches_sorted_prefix(skewed, count):
    assert_same_rows(
        collect_rows(ranking.take_first_rows(skewed, ["id"], count)),
        collect_rows(skewed.orderBy("id"))[:count],
    )


def test_ranking_and_median_handle_empty_input(skewed):
    assert ranking.numbered(skewed.limit(0), ["label"], ["id"]).isEmpty()
    assert statistics.median(skewed.limit(0), "id") is None


@pytest.mark.parametrize("max_in_memory", [0, statistics.MAX_VALUES_IN_MEMORY])
def test_quantiles_match_numpy(skewed, max_in_memory):
    fractions = {"least": 0.0, "q1": 0.25, "median": 0.5, "most": 1.0}
    scores_df = skewed.select("label", (col("id") % 50 / 7).alias("score"))
    scores_pdf = scores_df.toArrow().to_pandas()
    counts_df = statistics.value_counts(scores_df, ["label"], "score")
    for label, *actual in statistics.compute_quantiles(
        counts_df, ["label"], fractions, max_in_memory
    ).collect():
        assert actual == pytest.approx(
            np.quantile(
                scores_pdf.score[scores_pdf.label == label], list(fractions.values())
            )
        )


def test_stratified_split_is_exact_balanced_and_independent_of_partitioning(skewed):
    split_rows = collect_rows(sampling.stratified_split(skewed, "label", ["id"]))
    for label, size in Counter(row["label"] for row in split_rows).items():
        fold_sizes = Counter(row["fold"] for row in split_rows if row["label"] == label)
        assert (
            fold_sizes[None] == round(size / 5)
            and np.ptp([fold_sizes[fold] for fold in range(5)]) <= 1
        )
    assert all((row["split"] == "test") == (row["fold"] is None) for row in split_rows)
    first_half = sorted(split_rows, key=lambda row: row["id"])[:1000]
    assert 150 < sum(row["split"] == "test" for row in first_half) < 250
    repartitioned_df = skewed.repartition(3).sortWithinPartitions("level")
    assert_same_rows(
        collect_rows(sampling.stratified_split(repartitioned_df, "label", ["id"])),
        split_rows,
    )
    reseeded = collect_rows(
        sampling.stratified_split(skewed, "label", ["id"], seed=1).where(
            "split = 'test'"
        )
    )
    assert {row["id"] for row in reseeded} != {
        row["id"] for row in split_rows if row["split"] == "test"
    }


@pytest.mark.parametrize(("size", "per_class"), [(20_000, 150), (240, 120)])
def test_balanced_sample_takes_first_rows_per_class_and_shuffles_them(
    lake, size, per_class
):
    lake.put(
        "code_samples",
        [
            {"sample_id": key, "is_vulnerable": key >= 500 if key else None}
            for key in range(650)
        ],
    )
    rows = sorted(
        lake.rows(balanced_shuffled_sample, size=size),
        key=lambda row: row["shuffle_position"],
    )
    expected = {
        first_id + offset: offset + 1
        for first_id in (1, 500)
        for offset in range(per_class)
    }
    assert {row["sample_id"]: row["class_position"] for row in rows} == expected
    assert [row["shuffle_position"] for row in rows] == list(
        range(1, 2 * per_class + 1)
    )
    assert 0.35 <= np.mean([row["is_vulnerable"] for row in rows[:per_class]]) <= 0.65


def test_samples_are_empty_when_a_class_is_absent(lake):
    lake.put(
        "code_samples",
        [
            {"sample_id": key, "is_vulnerable": False, "cwe_id": "SAFE"}
            for key in range(9)
        ],
    )
    assert lake.rows(balanced_shuffled_sample) == lake.rows(ratio_sample) == []
