"""Jobs that mine advisories for the keywords, examples and statistics of each CWE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size

from vulnlake.operators import feeds, knowledge
from vulnlake.operators.catalog import match_keywords
from vulnlake.operators.feeds import LEGACY_CVE_FEED
from vulnlake.session import checkpoint_to_shared_dir
from vulnlake.sources.workspace import Workspace


def _load_cve_advisories(workspace: Workspace) -> DataFrame:
    return workspace.table("advisory_store").filter(col("source") == "CVE")


def _build_knowledge_base(workspace: Workspace) -> DataFrame:
    return knowledge.build_knowledge_base(
        _load_cve_advisories(workspace), workspace.table("cwe_catalog")
    )


def legacy_cve_mining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract CWEs, English descriptions and patch URLs from CVE files in the legacy schema.

    Input: `cve_files` under legacy/.
    Output: `counts` of processed and skipped files; `skipped`, the malformed files.
    Result: one row per CVE whose latest well-formed file lists at least one CWE.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    parsed = checkpoint_to_shared_dir(
        LEGACY_CVE_FEED.unpack(workspace.table("cve_files")).drop("raw")
    )
    with workspace.publish("legacy_cve_mining") as folder:
        folder.write_reports(
            counts=feeds.count_ingested_records(parsed), skipped=feeds.rejected(parsed)
        )
    return (
        LEGACY_CVE_FEED.newest_records(parsed)
        .filter(size("cwes") > 0)
        .select(
            "cve_id",
            "file_id",
            get("cwes", 0).alias("primary_cwe"),
            "cwes",
            "description",
            "patch_urls",
        )
    )


def cwe_knowledge_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate CVE advisories by CWE into a knowledge base for writing detection rules.

    Input: `advisory_store`, `cwe_catalog`.
    Output: `knowledge_base` and its `keyword_index`, as JSON.
    Result: one row per catalog CWE referenced by a CVE, with its frequency, mean score, ten example
    descriptions, and the indicator keywords found in any of its descriptions.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    knowledge_base = checkpoint_to_shared_dir(_build_knowledge_base(workspace))
    with workspace.publish("cwe_knowledge_base") as folder:
        folder.write_reports(
            knowledge_base=knowledge_base,
            keyword_index=knowledge.build_inverted_index(knowledge_base),
        )
    return knowledge_base


def keyword_inverse_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each indicator keyword to the CWEs whose CVE advisories contain it.

    Input: `advisory_store`, `cwe_catalog`.
    Result: one row per matched keyword, with the sorted catalog names of those CWEs.
    """
    return knowledge.build_inverted_index(
        _build_knowledge_base(Workspace(spark, data_dir))
    )


def cwe_pattern_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the latest CVE records by primary CWE, for looking up real-world examples.

    Records must have an English description. Severity comes from CVSS v3 and defaults to MEDIUM.

    Input: `cve_files`.
    Output: `index`, with one row per record.
    Result: one row per CWE, with record counts by severity; the ten focus CWEs are always included.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    entries = knowledge.build_pattern_index(workspace.table("cve_files"))
    with workspace.publish("cwe_pattern_index") as folder:
        index = folder.write_table(
            "index", entries.sortWithinPartitions("cwe_id", "cve_id")
        )
    return knowledge.count_patterns(index)


def cwe_top_keywords(
    spark: SparkSession, data_dir: str, *, limit: int = 15
) -> DataFrame:
    """Find the most frequent description words for each CWE, as keyword candidates.

    Each advisory is attributed to its first CWE id only.

    Input: `advisory_store`.
    Result: up to `limit` words of four or more letters per CWE.
    """
    return knowledge.get_top_words(
        Workspace(spark, data_dir).table("advisory_store", spread=True), limit
    )


def keyword_cwe_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest CWEs for advisories by matching catalog keywords against their descriptions.

    Input: `advisory_store`, `cwe_catalog`.
    Result: one row per advisory and suggested CWE, with the matched keywords and a `declared` flag
    for whether the advisory already lists that CWE.
    """
    workspace = Workspace(spark, data_dir)
    return match_keywords(
        workspace.table("advisory_store", spread=True), workspace.table("cwe_catalog")
    )


def category_keyword_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify CVE descriptions into five vulnerability categories by keyword, and keep the first examples of each.

    A description may match several categories. See `operators.knowledge` for each category's keywords
    and example limit.

    Input: `advisory_store`.
    Result: one row per category and selected advisory, with the category's size before the limit is applied.
    """
    return knowledge.select_category_examples(
        _load_cve_advisories(Workspace(spark, data_dir))
    )
