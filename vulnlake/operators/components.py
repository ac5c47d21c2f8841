"""Connected components in a logarithmic number of iterations (large-star and small-star; Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, posexplode

from vulnlake.operators.lookups import skew_safe_lookup_join
from vulnlake.session import checkpoint_to_shared_dir

EDGES_PER_TASK = 500_000


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    (src, dst), parent = np.split(node_indices, 2), np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes, nodes[parent]


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, roots = find_local_roots(edges["node"].to_numpy(), edges["root"].to_numpy())
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges in memory into star graphs with the same connectivity, reducing the number of iterations."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_TASK:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def _link_to_min_neighbour(adjacency_df: DataFrame, relink_df: DataFrame) -> DataFrame:
    """Link each neighbour in `relink_df` to the smallest node among its centre and that centre's neighbours."""
    min_neighbour_df = checkpoint_to_shared_dir(
        adjacency_df.groupBy("centre").agg(
            least(F.min("neighbour"), "centre").alias("root")
        )
    )
    joined_df = skew_safe_lookup_join(relink_df, min_neighbour_df, ["centre"])
    return joined_df.select(col("neighbour").alias("node"), "root").filter(
        "node != root"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    larger_neighbours_df = edges_df.select(
        col("root").alias("centre"), col("node").alias("neighbour")
    )
    return _link_to_min_neighbour(
        larger_neighbours_df.union(edges_df), larger_neighbours_df
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    smaller_neighbours_df = edges_df.toDF("centre", "neighbour")
    with_self_loops_df = smaller_neighbours_df.withColumn(
        "neighbour", explode(array("centre", "neighbour"))
    )
    return _link_to_min_neighbour(smaller_neighbours_df, with_self_loops_df)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots and no root has a root of its own."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("is_root", "node")
    )
    node_stats_df = endpoints_df.groupBy("node").agg(
        F.min("is_root").alias("only_root"), count("*").alias("edges")
    )
    return node_stats_df.filter("only_root = 0 AND edges > 1").isEmpty()


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) rows for a two-column edge list, where root is the smallest node ID in the component.

    Root nodes have no row of their own.
    """
    edges_df = edges_df.toDF("node", "root").filter("node != root")
    while True:
        edges_df = checkpoint_to_shared_dir(edges_df.distinct())
        num_partitions = edges_df.count() // min(edges_per_task, EDGES_PER_TASK) + 1
        edges_df = checkpoint_to_shared_dir(
            edges_df.repartition(num_partitions).mapInArrow(
                _contract_local_edges, "node bigint, root bigint"
            )
        )
        if num_partitions == 1 or _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))
