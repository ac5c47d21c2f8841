"""Streaming jobs for advisory upserts, commit scans and daily finding counts.

Each job maintains an aggregate that is independent of row order and batch boundaries, so late data is
always accepted and no watermark is used. A run processes all available input and then stops. Micro-batches
are limited to `batch_megabytes`, and a full table is split into at least `batches` of them. The next run
with the same `output_dir` resumes from the checkpoint without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import DataStreamWriter

from vulnlake.functions.dates import utc_date
from vulnlake.functions.findings import finding_level
from vulnlake.operators import feeds
from vulnlake.operators.feeds import CVE_FEED
from vulnlake.operators.repositories import hit_summary, scanned_versions
from vulnlake.operators.source_trees import SCANNABLE_EXTENSIONS
from vulnlake.sources.keyed_table import KeyedTable
from vulnlake.sources.workspace import Workspace
from vulnlake.streaming.runner import (
    MAX_BATCH_MEGABYTES,
    DEFAULT_BATCHES,
    build_append_writer,
    read_table_stream,
    run_until_caught_up,
    read_upserted_table,
    build_upsert_writer,
)


def stream_advisory_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_megabytes: int = MAX_BATCH_MEGABYTES,
) -> DataFrame:
    """Upsert the latest record for each CVE as new files arrive.

    As in `cve_ingest`, the most recently collected file is used; stale or malformed files never overwrite it.

    Input: `cve_files`.
    Output: `table`, keyed by CVE ID; `quarantine`.
    Result: one row per CVE, with its delivery count and first collection time.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable("stream_advisory_upsert")
    records_df = CVE_FEED.unpack(
        read_table_stream(workspace, "cve_files", job_dir, batches, batch_megabytes)
    )
    content_cols = ("description", "severity", "cvss_score", "cwes")
    latest_df = (
        CVE_FEED.flatten(feeds.filter_valid_records(records_df))
        .groupBy("cve_id")
        .agg(
            F.max(struct(*CVE_FEED.recency, *content_cols)).alias("newest"),
            F.min("collected_at").alias("first_collected_at"),
            count("*").alias("deliveries"),
        )
        .select("*", "newest.*")
        .select(
            "cve_id",
            "file_id",
            "collected_at",
            "first_collected_at",
            *content_cols,
            "deliveries",
        )
    )
    table = KeyedTable(job_dir / "table", ["cve_id"])
    run_until_caught_up(
        spark,
        build_upsert_writer(latest_df, job_dir, table),
        build_append_writer(feeds.rejected(records_df), job_dir, "quarantine"),
    )
    return read_upserted_table(table, latest_df)


def _aggregate_latest_by_path(versions_df: DataFrame) -> DataFrame:
    summary_cols = hit_summary()
    return (
        versions_df.withColumns(summary_cols)
        .groupBy("repo", "file_path")
        .agg(
            F.max(struct("committed_at", "file_id", *summary_cols)).alias("newest"),
            count("*").alias("versions"),
        )
        .select("*", "newest.*")
        .select(
            "repo", "file_path", "file_id", "committed_at", "versions", *summary_cols
        )
    )


def stream_commit_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_megabytes: int = MAX_BATCH_MEGABYTES,
) -> DataFrame:
    """Scan files with the built-in rules as commits arrive and upsert the findings for each path's latest version.

    One streaming query scans each version once. A downstream query aggregates its output, which keeps
    file contents and snippets out of shuffles and the state store.

    Input: `source_files`.
    Output: `versions`, with the findings of every version; `table`, keyed by repository and path.
    Result: one row per scannable path, describing its latest commit.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable("stream_commit_scan")
    versions_df = scanned_versions(
        read_table_stream(workspace, "source_files", job_dir, batches, batch_megabytes),
        SCANNABLE_EXTENSIONS,
    )
    table = KeyedTable(job_dir / "table", ["repo", "file_path"])

    def build_downstream_writer() -> DataStreamWriter:
        reader = spark.readStream.schema(versions_df.schema).option(
            "maxBytesPerTrigger", batch_megabytes * 1_000_000
        )
        return build_upsert_writer(
            _aggregate_latest_by_path(reader.parquet((job_dir / "versions").path)),
            job_dir,
            table,
        )

    run_until_caught_up(
        spark,
        build_append_writer(versions_df, job_dir, "versions"),
        follower=build_downstream_writer,
    )
    return read_upserted_table(table, _aggregate_latest_by_path(versions_df))


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew, as streaming `dropDuplicates` has no map-side aggregation."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def stream_daily_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_megabytes: int = MAX_BATCH_MEGABYTES,
) -> DataFrame:
    """Maintain daily finding counts per repository, handling late and duplicate reports.

    Each finding is counted once, on the UTC date of its scan. The state store retains every
    finding ID so that duplicates are dropped no matter how late they arrive.

    Input: `scan_findings`.
    Output: `table`, keyed by repository and day.
    Result: one row per repository and day with findings; `blocked` is true if any of them is critical.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable("stream_daily_findings")
    raw_findings_df = read_table_stream(
        workspace, "scan_findings", job_dir, batches, batch_megabytes
    )
    findings_df = raw_findings_df.select(
        "finding_id", "repo", "scanned_at", finding_level().alias("level")
    )
    daily_counts_df = (
        findings_df.mapInArrow(_deduplicate_per_batch, findings_df.schema)
        .dropDuplicates(["finding_id"])
        .groupBy("repo", utc_date(col("scanned_at")).alias("scan_day"))
        .agg(
            count("*").alias("findings"),
            count_if(col("level") == "CRITICAL").alias("critical"),
            count_if(col("level") == "HIGH").alias("high"),
            F.max("scanned_at").alias("last_scanned_at"),
        )
        .withColumn("blocked", col("critical") > 0)
    )
    table = KeyedTable(job_dir / "table", ["repo", "scan_day"])
    run_until_caught_up(spark, build_upsert_writer(daily_counts_df, job_dir, table))
    return read_upserted_table(table, daily_counts_df)
