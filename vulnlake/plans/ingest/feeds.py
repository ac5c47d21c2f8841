"""Jobs that ingest each advisory feed into its own table, and views of the latest records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    inline,
    size,
    sort_array,
)

from vulnlake.functions.columns import complex_literal
from vulnlake.functions.dates import (
    DEFAULT_AS_OF,
    RECENT_DAYS,
    age_in_days,
    within_days,
)
from vulnlake.operators import feeds
from vulnlake.operators.feeds import CVE_FEED, GHSA_FEED, NVD_FEED, FeedSpec
from vulnlake.operators.ranking import top_k
from vulnlake.session import checkpoint_to_shared_dir, run_concurrently
from vulnlake.sources.keyed_table import KeyedTable
from vulnlake.sources.workspace import Workspace

MAIN_ECOSYSTEMS = ("npm", "pip", "maven", "composer", "nuget")


def _ingest(
    workspace: Workspace, job_name: str, feed: FeedSpec, records: DataFrame
) -> DataFrame:
    """Upsert valid records into `<job_name>/table`, quarantine invalid ones, and return the updated table."""
    table = KeyedTable(workspace.output / job_name / "table", [feed.key], feed.recency)
    with workspace.publish(job_name) as folder:
        run_concurrently(
            workspace.spark,
            lambda: table.upsert(feed.newest_records(records)),
            lambda: folder.write_reports(
                quarantine=feeds.rejected(records),
                counts=feeds.count_ingested_records(records),
            ),
        )
    return table.read()


def cve_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten CVE record files and upsert the latest version of each record into a table.

    Records are collected again whenever they change, and files may arrive late. The most recently collected
    file wins regardless of which run ingested it, so the job is idempotent. A file that is not a JSON
    object never overwrites a record. A missing id defaults to the file name.

    Input: `cve_files` under YEAR/.../CVE-*.json.
    Output: `table`, keyed by CVE id and including the raw body; `quarantine`; `counts`.
    Result: one row per CVE in the stored table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    parsed = checkpoint_to_shared_dir(
        CVE_FEED.unpack(workspace.table("cve_files", spread=True))
    )
    return _ingest(workspace, "cve_ingest", CVE_FEED, parsed).select(
        "cve_id",
        "file_id",
        "description",
        "severity",
        "cvss_score",
        "cwes",
        "products",
        "ref_urls",
        "published",
        "updated",
        "collected_at",
    )


def nvd_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode NVD pages into items and upsert the latest version of each item into a table.

    Items may be duplicated across or within pages; deduplication keeps the last occurrence on the most
    recently fetched page. Only an item's vulnerable CPEs are listed.

    Input: `nvd_pages`.
    Output: `table`, keyed by CVE id and including the raw item; `quarantine` of items without an id; `counts`.
    Result: one row per CVE in the stored table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return _ingest(
        workspace, "nvd_ingest", NVD_FEED, NVD_FEED.unpack(workspace.table("nvd_pages"))
    ).select(
        "cve_id",
        "page_id",
        "description",
        "severity",
        "cvss_score",
        "vector_string",
        "cwes",
        "cpes",
        "ref_urls",
        "published",
        "last_modified",
        "vuln_status",
        "fetched_at",
    )


def ghsa_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten GHSA package advisories and upsert the latest version of each into a table.

    The most recently fetched version overwrites the entire row. Withdrawn advisories and those
    without a CVSS rating are kept.

    Input: `ghsa_feed`.
    Output: `table`, keyed by advisory id and including the raw advisory; `quarantine` of rows without an id; `counts`.
    Result: one row per advisory in the stored table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return _ingest(
        workspace,
        "ghsa_ingest",
        GHSA_FEED,
        GHSA_FEED.unpack(workspace.table("ghsa_feed")),
    ).select(
        "ghsa_id",
        "fetch_id",
        "cve_id",
        "summary",
        "description",
        "severity",
        "cvss_score",
        "cvss_vector",
        "cwes",
        "packages",
        "ref_urls",
        "published",
        "updated",
        "withdrawn",
        "fetched_at",
    )


def nvd_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = DEFAULT_AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """List the NVD items published in the `days` days up to `as_of`.

    Only an item's latest version is considered, so the date filter must run after deduplication. Both
    bounds of the date range are inclusive.

    Input: `nvd_pages`.
    Result: one row per recent CVE, with its age in whole days and its number of vulnerable CPEs.
    """
    pages = Workspace(spark, data_dir).table("nvd_pages")
    published = col("published")
    items = NVD_FEED.newest_fields(
        pages, published, "severity", "cvss_score", size("cpes").alias("cpe_count")
    )
    return items.filter(within_days(published, as_of, days)).select(
        "cve_id",
        published,
        "severity",
        "cvss_score",
        age_in_days(published, as_of).alias("age_days"),
        "cpe_count",
    )


def ghsa_ecosystem_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    ecosystems: Sequence[str] = MAIN_ECOSYSTEMS,
    limit: int = 200,
) -> DataFrame:
    """List the latest advisories for each package ecosystem, for the teams that depend on it.

    An advisory appears under every ecosystem in which it affects a package. Advisories without a valid
    publication date sort last.

    Input: `ghsa_feed`.
    Result: up to `limit` rows per ecosystem, each with the names of the affected packages in that ecosystem.
    """
    feed = Workspace(spark, data_dir).table("ghsa_feed")
    affected_ecosystems = array_intersect(
        col("packages.ecosystem"), complex_literal(list(ecosystems), "array<string>")
    )
    advisories = GHSA_FEED.newest_fields(feed, "published", "severity", "packages")
    exploded = advisories.withColumn("ecosystem", explode(affected_ecosystems))
    package_names = F.filter(
        "packages", lambda package: package["ecosystem"] == col("ecosystem")
    )["name"]
    return (
        top_k(exploded, ["ecosystem"], [desc_nulls_last("published"), "ghsa_id"], limit)
        .withColumn("package_names", sort_array(array_distinct(package_names)))
        .select(
            "ecosystem", "ghsa_id", "place", "published", "severity", "package_names"
        )
    )


def top_ecosystems(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Rank package ecosystems by the number of affected-package entries in the latest advisory versions.

    Input: `ghsa_feed`.
    Result: up to `limit` ecosystems, with counts of package entries, advisories and distinct package names.
    """
    counts = (
        GHSA_FEED.newest_fields(
            Workspace(spark, data_dir).table("ghsa_feed"), "packages"
        )
        .select("ghsa_id", inline("packages"))
        .groupBy("ecosystem")
        .agg(
            count("*").alias("affected_packages"),
            count_distinct("ghsa_id").alias("advisories"),
            count_distinct("name").alias("distinct_packages"),
        )
    )
    ranked = top_k(counts, [], [desc("affected_packages"), "ecosystem"], limit)
    return ranked.select(
        "ecosystem", "place", "affected_packages", "advisories", "distinct_packages"
    )
