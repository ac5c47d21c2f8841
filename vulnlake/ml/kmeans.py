"""Flat and hierarchical k-means clustering on a `coordinates` column."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, sqrt, when, zip_with

from vulnlake.functions.arrays import array_sum
from vulnlake.functions.columns import complex_literal
from vulnlake.ml.training_sets import checkpoint_deterministically
from vulnlake.operators.sampling import SEED

MAX_ITERATIONS = 300


@dataclass(frozen=True)
class ClusterStats:
    """A cluster's row count, centroid and within-cluster sum of squared errors."""

    rows: int
    mean: list[float]
    squared_error: float


def _with_features(points_df: DataFrame, key_col: str) -> DataFrame:
    return checkpoint_deterministically(
        points_df.withColumn("features", array_to_vector(col("coordinates"))),
        [key_col],
        points_df.count(),
    )


def _assign_clusters(
    features_df: DataFrame, train_df: DataFrame, k: int, output_col: str
) -> DataFrame:
    """Fit k-means on `train_df` and assign each row of `features_df` to a cluster.

    Uses one initialisation step per centroid, so extreme outliers cannot dominate sampling and leave a cluster empty.
    """
    estimator = KMeans(
        k=k, maxIter=MAX_ITERATIONS, initSteps=k, seed=SEED, predictionCol=output_col
    )
    return estimator.fit(train_df).transform(features_df)


def _summarize_clusters(
    clustered_df: DataFrame, cluster_col: str
) -> dict[int, ClusterStats]:
    summary = Summarizer.metrics("count", "mean", "variance").summary(col("features"))
    return {
        cluster_id: ClusterStats(
            count,
            mean.toArray().tolist(),
            float(variance.toArray().sum()) * (count - 1),
        )
        for cluster_id, (count, mean, variance) in sorted(
            clustered_df.groupBy(cluster_col).agg(summary).collect()
        )
    }


def _euclidean_distance(left: Column, right: Column) -> Column:
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def kmeans(
    points_df: DataFrame, key_col: str, k: int
) -> tuple[DataFrame, dict[int, ClusterStats]]:
    """Return the rows with `cluster`, `cluster_size` and centroid `distance` added, plus per-cluster statistics."""
    features_df = _with_features(points_df, key_col)
    clustered_df = _assign_clusters(features_df, features_df, k, "cluster")
    cluster_stats = _summarize_clusters(clustered_df, "cluster")
    stats_lookup = [
        asdict(cluster_stats[cluster_id]) if cluster_id in cluster_stats else None
        for cluster_id in range(k)
    ]
    stats = get(
        complex_literal(
            stats_lookup, "array<struct<rows: bigint, mean: array<double>>>"
        ),
        "cluster",
    )
    metric_cols = {
        "cluster_size": stats["rows"],
        "distance": _euclidean_distance(col("coordinates"), stats["mean"]),
    }
    return clustered_df.withColumns(metric_cols).drop("features"), cluster_stats


def bisecting_kmeans(points_df: DataFrame, key_col: str, num_leaves: int) -> DataFrame:
    """Add `cluster_2` to `cluster_<num_leaves>`, bisecting the cluster with the largest squared error at each level.

    MLlib's `BisectingKMeans` is similar, but exposes only the leaf clusters and not the intermediate levels.
    """
    hierarchy_df = _with_features(points_df, key_col).withColumn("cluster_1", lit(0))
    for num_clusters in range(2, num_leaves + 1):
        parent_cluster = col(f"cluster_{num_clusters - 1}")
        cluster_stats = _summarize_clusters(hierarchy_df, f"cluster_{num_clusters - 1}")
        cluster_to_split = max(
            cluster_stats,
            key=lambda cluster_id: cluster_stats[cluster_id].squared_error,
        )
        bisected_df = _assign_clusters(
            hierarchy_df,
            hierarchy_df.filter(parent_cluster == cluster_to_split),
            2,
            "_half",
        )
        is_reassigned = (parent_cluster == cluster_to_split) & (col("_half") == 1)
        hierarchy_df = bisected_df.withColumn(
            f"cluster_{num_clusters}",
            when(is_reassigned, num_clusters - 1).otherwise(parent_cluster),
        ).drop("_half")
    return hierarchy_df.drop("cluster_1", "features")
