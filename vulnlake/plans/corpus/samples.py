"""Sampling, train/test splitting and class weighting for the labelled snippets in `code_samples`.

"First" always means ordered by `sample_id`, and "random" means ordered by a seeded hash of it, so results
do not depend on the table's physical layout. Snippets missing the label a job requires are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, least, lit

from vulnlake.functions.text import has_content
from vulnlake.operators import sampling
from vulnlake.operators.catalog import match_keywords
from vulnlake.operators.counting import count_by
from vulnlake.operators.ranking import shuffled
from vulnlake.operators.sampling import NUM_FOLDS, MIN_CLASS_ROWS, SEED, TEST_FRACTION
from vulnlake.session import checkpoint_to_shared_dir
from vulnlake.sources.workspace import Workspace

ADVISORIES_PER_SAMPLE = 10


def _load_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Workspace(spark, data_dir)
        .table("code_samples")
        .select("sample_id", col("cwe_id").alias("label"))
        .dropna()
    )


def balanced_shuffled_sample(
    spark: SparkSession, data_dir: str, *, size: int = 20_000, seed: int = SEED
) -> DataFrame:
    """Take the first vulnerable and safe snippets in equal numbers, up to `size` in total, and shuffle them.

    Result: one row per sampled snippet, with its position within its class and in the shuffled order.
    """
    samples = (
        Workspace(spark, data_dir)
        .table("code_samples")
        .select("sample_id", "is_vulnerable")
    )
    balanced = checkpoint_to_shared_dir(
        sampling.balance_classes(
            samples, "is_vulnerable", ["sample_id"], per_class=size // 2
        )
    )
    return shuffled(balanced, [], ["sample_id"], seed).select(
        *balanced.columns, col("place").alias("shuffle_position")
    )


def ratio_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    safe_per_vulnerable: int = 3,
    min_rows: int = MIN_CLASS_ROWS,
) -> DataFrame:
    """Downsample safe snippets to a fixed ratio, then drop classes with too few rows to train on.

    Downsampling keeps all vulnerable snippets and the first `safe_per_vulnerable` safe snippets for each.

    Result: one row per sampled snippet, with its label and that label's row count.
    """
    downsampled = sampling.downsample_safe_rows(
        _load_class_labels(spark, data_dir), ["sample_id"], safe_per_vulnerable
    )
    return sampling.drop_rare_labels(downsampled, min_rows)


def quota_sample(
    spark: SparkSession, data_dir: str, *, min_quota: int = 50, max_quota: int = 200
) -> DataFrame:
    """Sample snippets per CWE in proportion to the number of advisories that match its keywords.

    Each catalog CWE gets one snippet per ten matching advisories, clamped between `min_quota`
    and `max_quota`. A CWE with fewer snippets than its quota contributes all of them.

    Input: also `advisory_store` and `cwe_catalog`.
    Result: one row per sampled snippet, with its CWE's quota and its rank within that CWE.
    """
    workspace = Workspace(spark, data_dir)
    catalog = workspace.table("cwe_catalog")
    matches = match_keywords(workspace.table("advisory_store", spread=True), catalog)
    match_counts = (
        catalog.select("cwe_id")
        .join(count_by(matches, "cwe_id", name="advisories"), "cwe_id", "left")
        .fillna(0)
    )
    quota = least(
        greatest(floor(col("advisories") / ADVISORIES_PER_SAMPLE), lit(min_quota)),
        lit(max_quota),
    )
    quotas = match_counts.withColumn("quota", quota.cast("int"))
    candidates = (
        workspace.table("code_samples")
        .filter(has_content(col("code")))
        .select("sample_id", "cwe_id")
    )
    sampled = sampling.apply_group_quotas(
        candidates, quotas, "cwe_id", ["sample_id"], max_quota=max_quota
    )
    return sampled.select("sample_id", "cwe_id", "advisories", "quota", "place")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split snippets into train and test sets, stratified by class, and assign train rows to folds.

    Sizes are exact: every class contributes `test_fraction` of its rows, and its fold sizes differ by at most one.

    Result: one row per snippet; `fold` is null for test rows.
    """
    return sampling.stratified_split(
        _load_class_labels(spark, data_dir),
        "label",
        ["sample_id"],
        test_fraction,
        num_folds,
        seed,
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the snippet classes and compute training weights that correct for class imbalance.

    Result: one row per class, with its row count, its proportion and two weight variants.
    """
    return sampling.class_weights(_load_class_labels(spark, data_dir))
