"""Class balancing and train/test splitting. Results depend on keys and seeds, never on physical row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, when

from vulnlake.functions.taxonomy import SAFE
from vulnlake.operators.counting import count_by
from vulnlake.operators.lookups import skew_safe_lookup_join
from vulnlake.operators.ranking import (
    take_first_rows,
    numbered,
    add_global_row_numbers,
    shuffled,
    top_k,
)
from vulnlake.session import checkpoint_to_shared_dir

SEED = 42
TRAIN, TEST = "train", "test"
MIN_CLASS_ROWS = 5
TEST_FRACTION = 0.2
NUM_FOLDS = 5


def balance_classes(
    df: DataFrame,
    flag_column: str,
    order: Sequence[str],
    slice_on: str | None = None,
    per_class: int | None = None,
) -> DataFrame:
    """Downsample both classes of a boolean column to equal size, keeping the first rows and adding `class_position`."""
    df = df.filter(col(flag_column).isNotNull())
    minority_size = min(
        df.agg(count_if(flag_column), count_if(~col(flag_column))).first()
    )
    ranked_df = (
        numbered(df, [flag_column], order, slice_on)
        .drop("group_rows")
        .withColumnRenamed("place", "class_position")
    )
    return ranked_df.filter(
        col("class_position")
        <= (minority_size if per_class is None else min(minority_size, per_class))
    )


def downsample_safe_rows(
    df: DataFrame, order: Sequence[str], safe_per_vulnerable: int
) -> DataFrame:
    """Keep all vulnerable rows and the first SAFE rows, up to `safe_per_vulnerable` per vulnerable row."""
    vulnerable_df = df.filter(col("label") != SAFE)
    safe_df = df.filter(col("label") == SAFE)
    return vulnerable_df.unionByName(
        take_first_rows(safe_df, order, safe_per_vulnerable * vulnerable_df.count())
    )


def add_label_counts(df: DataFrame) -> DataFrame:
    """Add the row count of each `label` as `label_rows`."""
    label_counts_df = checkpoint_to_shared_dir(count_by(df, "label", name="label_rows"))
    return skew_safe_lookup_join(df, label_counts_df, ["label"]).select(
        *df.columns, "label_rows"
    )


def drop_rare_labels(df: DataFrame, min_rows: int = MIN_CLASS_ROWS) -> DataFrame:
    """Drop labels with too few rows to train on, and add each remaining label's row count as `label_rows`."""
    return add_label_counts(df).filter(col("label_rows") >= min_rows)


def apply_group_quotas(
    df: DataFrame,
    quotas_df: DataFrame,
    group_column: str,
    order: Sequence[str],
    max_quota: int,
) -> DataFrame:
    """Keep the first `quota` rows of each group, with their `place`. Groups without a quota are dropped."""
    return (
        top_k(df, [group_column], order, max_quota)
        .join(quotas_df, group_column)
        .filter(col("place") <= col("quota"))
    )


def stratified_split(
    df: DataFrame,
    label_column: str,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add `label_rows`, a `split` with the exact test fraction per label, and a round-robin `fold` for train rows."""
    test_count = floor(col("group_rows") * test_fraction + 0.5)
    is_train = col("place") > test_count
    return shuffled(df, [label_column], keys, seed).select(
        *df.columns,
        col("group_rows").alias("label_rows"),
        when(is_train, TRAIN).otherwise(TEST).alias("split"),
        when(is_train, (col("place") - test_count - 1) % num_folds)
        .cast("int")
        .alias("fold"),
    )


def class_weights(df: DataFrame) -> DataFrame:
    """Compute each label's lexicographic index, sample count, share, and two weights that offset class imbalance."""
    label_counts_df = checkpoint_to_shared_dir(count_by(df, "label", name="samples"))
    samples = col("samples")
    num_classes = col("group_rows")
    total = label_counts_df.agg(F.sum("samples")).first()[0] or 0
    return add_global_row_numbers(label_counts_df, ["label"]).select(
        "label",
        (col("place") - 1).cast("int").alias("label_index"),
        samples,
        (samples / total).alias("share"),
        (total / (num_classes * samples)).alias("balanced_weight"),
        ((total - samples) / total).alias("complement_weight"),
    )
