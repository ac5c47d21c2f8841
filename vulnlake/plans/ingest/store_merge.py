"""Jobs that merge all three feeds into the advisory store and compute their summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from vulnlake.functions.arrays import coalesce_array
from vulnlake.functions.dates import parse_time
from vulnlake.operators import advisory_store
from vulnlake.operators.advisory_profile import SEVERITIES
from vulnlake.operators.feeds import SOURCE_FEEDS
from vulnlake.session import checkpoint_to_shared_dir, run_concurrently
from vulnlake.sources.folders import Folder
from vulnlake.sources.workspace import Workspace

# Follows the input table naming, so the merge's output folder can be used as `data_dir` for other jobs.
MERGED_STORE_PATH = "advisory_store.parquet"


def union_feed_records(workspace: Workspace) -> DataFrame:
    """Union all records from the three feeds, normalised to the advisory store schema."""
    raw_feeds = {
        source: workspace.table(feed.table) for source, feed in SOURCE_FEEDS.items()
    }
    return advisory_store.normalize_deliveries(raw_feeds)


def merge_store(workspace: Workspace, folder: Folder) -> DataFrame:
    """Write the merged store and its per-source counts to `folder`, and return the merged store."""
    spark = workspace.spark
    store = workspace.table("advisory_store")
    upserts, max_doc_id = run_concurrently(
        spark,
        lambda: checkpoint_to_shared_dir(
            advisory_store.resolve_upserts(store, union_feed_records(workspace))
        ),
        lambda: store.agg(F.max("doc_id")).first()[0] or 0,
    )
    merged, _ = run_concurrently(
        spark,
        lambda: folder.write_table(
            MERGED_STORE_PATH, advisory_store.apply_upserts(upserts, max_doc_id)
        ),
        lambda: folder.write_reports(
            counts=advisory_store.count_merge_actions(upserts)
        ),
    )
    advisory_store.require_unique_keys(merged)
    return merged


def advisory_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the three feeds into a new copy of the advisory store, using last-write-wins per key.

    An incoming record overwrites the entire stored row unless it is older. Existing advisories keep
    their `doc_id`, new ones get unused ids, and nothing is deleted. The input store is never
    modified, and the new store is published only after its keys pass the uniqueness check.

    Input: `cve_files`, `nvd_pages`, `ghsa_feed`, `advisory_store`.
    Output: `advisory_store.parquet`; `counts` of inserted, updated, kept and skipped rows per source.
    Result: one row per source and advisory, with its merge `action`.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with workspace.publish("advisory_store_merge") as folder:
        merged = merge_store(workspace, folder)
    return merged.withColumns(
        {"cwes": coalesce_array("cwes"), "published": parse_time(col("published"))}
    ).select(
        "source",
        "advisory_id",
        "action",
        "description",
        "severity",
        "cvss_score",
        "cwes",
        "published",
        "collected_at",
    )


def feed_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feed, as a sanity check before merging it into the store.

    Only the latest valid record of each advisory is counted.

    Input: `cve_files`, `nvd_pages`, `ghsa_feed`.
    Result: one row per source, with total and per-severity advisory counts, and the mean, minimum and maximum score.
    """
    advisories = advisory_store.get_latest_deliveries(
        union_feed_records(Workspace(spark, data_dir)), "severity", "cvss_score"
    )
    return advisories.groupBy("source").agg(
        count("*").alias("advisories"),
        *(
            count_if(col("severity") == severity).alias(severity.lower())
            for severity in SEVERITIES
        ),
        avg("cvss_score").alias("mean_score"),
        F.min("cvss_score").alias("min_score"),
        F.max("cvss_score").alias("max_score"),
    )
