"""Test components, clustering and anomaly detection against dense linear algebra and brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from vulnlake.functions.batches import SPARSE_VECTOR_SCHEMA
from vulnlake.ml.isolation_forest import IsolationForest
from vulnlake.ml.kmeans import bisecting_kmeans, kmeans
from vulnlake.ml.one_class_svm import OneClassSvm
from vulnlake.operators.components import connected_components
from vulnlake.sources.folders import Folder


def make_points_df(spark, points, ids=None):
    ids = range(len(points)) if ids is None else ids
    return spark.createDataFrame(
        list(zip(map(int, ids), points.tolist())),
        "doc_id bigint, coordinates array<double>",
    )


def make_vectors_df(spark, points):
    rows = [
        (doc_id, (np.flatnonzero(point).tolist(), point[point != 0].tolist()))
        for doc_id, point in enumerate(points)
    ]
    return spark.createDataFrame(rows, f"doc_id bigint, vector {SPARSE_VECTOR_SCHEMA}")


def squared_error(points, clusters):
    return sum(
        np.square(points[clusters == c] - points[clusters == c].mean(axis=0)).sum()
        for c in set(clusters)
    )


def test_five_distinct_points_yield_five_clusters_despite_skew(spark):
    points_df = make_points_df(
        spark,
        np.array(
            [[0.0, 0.0]] * 300 + [[0.01, 0.0], [1.0, 1.0], [50.0, 0.0], [9000.0, 1.0]]
        ),
    )
    assert kmeans(points_df, "doc_id", 5)[0].select("cluster").distinct().count() == 5
    assert (
        bisecting_kmeans(points_df, "doc_id", 5).select("cluster_5").distinct().count()
        == 5
    )


def make_mixed_clusters():
    """Generate a long chain, loose blobs, a lattice spaced at exactly the radius, near and exact duplicates, and noise."""
    rng = np.random.default_rng(7)
    chain = np.outer(np.linspace(0, 40, 300), [1, 0.5, 0]) + rng.normal(
        0, 0.05, (300, 3)
    )
    blobs = np.repeat(rng.uniform(-20, 20, (8, 3)), 40, axis=0) + rng.normal(
        0, 0.45, (320, 3)
    )
    lattice = np.array([[x / 2, y / 2, 30.0] for x in range(8) for y in range(8)])
    duplicates = np.vstack(
        [rng.normal(0, 0.02, (300, 3)) + [10, 5.55, 0], np.full((100, 3), -25.0)]
    )
    return np.vstack(
        [chain, blobs, lattice, duplicates, rng.uniform(-20, 20, (120, 3))]
    )


@pytest.mark.parametrize("edges_per_task", [100, 100_000])
def test_connected_components_on_long_chains_and_star_graph(spark, edges_per_task):
    nodes = np.random.default_rng(5).permutation(900).tolist()
    groups = [nodes[:400], nodes[400:600], nodes[600:]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *zip(groups[1], groups[1][1:]),
        *((groups[2][0], n) for n in groups[2]),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
        ).collect()
    )
    assert roots == {
        node: min(group) for group in groups for node in group if node != min(group)
    }


def test_isolation_forest_detects_injected_outlier_and_reloads(spark, tmp_path):
    points = np.vstack(
        [
            np.random.default_rng(2).normal(size=(400, 3)),
            np.zeros((50, 3)),
            [[9.0, -9.0, 9.0]],
        ]
    )
    vectors_df = make_vectors_df(spark, points)
    folder = Folder(spark, str(tmp_path))
    IsolationForest.fit(vectors_df, "doc_id").save(folder)
    forests = (
        IsolationForest.load(folder),
        IsolationForest.fit(vectors_df.repartition(3), "doc_id"),
    )
    scores = np.array(
        vectors_df.select(
            *(forest.score(col("vector")) for forest in forests)
        ).collect()
    )
    assert (
        (scores[:, 0] == scores[:, 1]).all()
        and scores[:, 0].argmax() == 450
        and len(set(scores[400:450, 0])) == 1
    )


def test_one_class_svm_detects_outliers_inside_and_outside_ring_and_reloads(
    spark, tmp_path
):
    angles = np.random.default_rng(4).uniform(0, 2 * np.pi, 400)
    ring = 5 * np.column_stack([np.cos(angles), np.sin(angles)])
    points_df = make_points_df(spark, np.vstack([ring, [[0.0, 0.0], [12.0, 3.0]]]))
    folder = Folder(spark, str(tmp_path))
    model = OneClassSvm.fit(points_df, "doc_id", gamma=0.15, regularisation=0.02)
    model.save(folder)
    score_cols = [
        svm.score(col("coordinates")) for svm in (model, OneClassSvm.load(folder))
    ]
    scores = np.array(points_df.select(*score_cols).collect())
    assert (scores[:, 0] == scores[:, 1]).all() and scores[400:].min() > scores[
        :400
    ].max()
