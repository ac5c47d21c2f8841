"""Reports on `scan_findings`, the uploaded results of past scans. No code is rescanned.

Field names vary by scanner; see `functions.findings` for how they are normalized. Duplicate
uploads of a report are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlake.errors import InputError
from vulnlake.operators import findings
from vulnlake.operators.counting import count_by
from vulnlake.operators.report_pages import LAYOUTS, report_pages
from vulnlake.sources.workspace import Workspace


def _load_scan_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("scan_findings")


def _load_unified_findings(workspace: Workspace) -> DataFrame:
    return findings.unified(
        workspace.table("scan_findings"), workspace.table("cwe_catalog")
    )


def findings_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize all scanners' findings to one schema, add remediation advice from the catalog, and rank by severity.

    Input: also `cwe_catalog`.
    Output: `findings` sorted by scan and rank, and their counts `by_level` and `by_title`, as JSON.
    Result: one row per finding, with its rank within the scan in `place`.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    unified_df = _load_unified_findings(workspace)
    with workspace.publish("findings_report") as folder:
        folder.write_reports(
            findings=unified_df,
            by_level=count_by(unified_df, "scan_id", "level"),
            by_title=count_by(unified_df, "scan_id", "title"),
        )
    return unified_df


def findings_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: str = "html",
    page_size: int = 100,
) -> DataFrame:
    """Render each scan's findings as a paginated 'html' or 'markdown' report, most severe first.

    Input: also `cwe_catalog`.
    Output: `pages`, a table from which a web front end or a build step can fetch a scan's report.
    Result: one row per scan and page of up to `page_size` findings, with the complete `document`.
    """
    if layout not in LAYOUTS:
        raise InputError(f"There is no layout {layout}; choose {' or '.join(LAYOUTS)}.")
    workspace = Workspace(spark, data_dir, output_dir)
    pages_df = report_pages(
        _load_unified_findings(workspace), LAYOUTS[layout], page_size
    )
    with workspace.publish("findings_pages") as folder:
        return folder.write_table("pages", pages_df)


def findings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each scan's findings by file and CWE, since overlapping windows report the same flaw repeatedly.

    Result: one row per scan, file and CWE, identifying both the first and the highest-confidence finding.
    """
    return findings.one_per_file_and_weakness(_load_scan_findings(spark, data_dir))


def findings_by_cwe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's findings by CWE.

    A finding counts toward every CWE it lists, so a repository's percentages may sum to more than 100.

    Input: also `cwe_catalog`.
    Result: one row per repository and CWE, ranked within the repository.
    """
    workspace = Workspace(spark, data_dir)
    return findings.by_weakness(
        workspace.table("scan_findings"), workspace.table("cwe_catalog")
    )


def findings_top_files(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """List the files with the most findings in each repository, to prioritize remediation.

    Result: up to `limit` files per repository.
    """
    return findings.top_files(_load_scan_findings(spark, data_dir), limit)


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's findings by risk level, by type and by detection method.

    Result: one row per repository, dimension and category; all four risk levels appear, even with a zero count.
    """
    return findings.summary(_load_scan_findings(spark, data_dir))


def scan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scan with the same scanner's previous scan of the repository, to track progress.

    Issues are keyed by file and CWE, so an issue persists when its line number changes. Scans are
    ordered by event time, so late-arriving reports do not affect the order.

    Result: one row per scan, with its persisting, introduced and resolved issues.
    """
    return findings.compare_scans(_load_scan_findings(spark, data_dir))


def approx_findings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scanner's coverage and confidence in a single pass, using approximate aggregates.

    Result: one row per scanner. Distinct counts are accurate to about 1%; duplicate uploads are
    included in `logged_rows` and in the score quantiles.
    """
    return findings.scanner_profiles(_load_scan_findings(spark, data_dir))
