"""Line-by-line scans of `source_files` for continuous integration, and per-repository reports derived from them.

If `checkout` is given, a job scans that directory as a single repository instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vulnlake.functions.dates import DEFAULT_AS_OF
from vulnlake.functions.taxonomy import SEVERITY_LEVELS
from vulnlake.operators import line_scan, repositories, source_trees
from vulnlake.operators.catalog import DEFAULT_SEVERITY, with_severity
from vulnlake.operators.counting import count_by, count_with_zeros
from vulnlake.operators.source_trees import SCANNABLE_EXTENSIONS, is_scannable
from vulnlake.session import checkpoint_to_shared_dir, run_concurrently
from vulnlake.sources.workspace import Workspace


def ci_rule_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checkout: str | None = None,
    extensions: Sequence[str] = SCANNABLE_EXTENSIONS,
) -> DataFrame:
    """Scan every line of the source trees with the 15 built-in security rules.

    No model is required. The scan covers all versions of the files selected by `source_tree_load`,
    including comments and string literals.

    Output: `findings` with a description and remediation advice, their counts `by_risk_level` and
    `by_type`, and the `unreadable` files, as JSON.
    Result: one row per file, line and matching rule.
    """
    workspace = Workspace(spark, data_dir, output_dir, checkout)
    versions_df = checkpoint_to_shared_dir(
        repositories.scanned_versions(
            workspace.table("source_files", spread=True), extensions
        )
    )
    findings_df = line_scan.as_findings(versions_df, col("hits"))
    with workspace.publish("ci_rule_scan") as folder:
        folder.write_reports(
            findings=line_scan.explained(findings_df),
            by_risk_level=count_with_zeros(findings_df, "risk_level", SEVERITY_LEVELS),
            by_type=count_by(findings_df, "vuln_type"),
            unreadable=repositories.unreadable_versions(versions_df),
        )
    return findings_df


def ci_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checkout: str | None = None,
    extensions: Sequence[str] = SCANNABLE_EXTENSIONS,
) -> DataFrame:
    """Pass or fail the current tree of each repository based on its critical rule findings.

    Only the latest commit of each path is evaluated, so fixed vulnerabilities do not fail the gate. On the
    command line, the job writes its output and then exits with status 1 if any repository fails.

    Output: the `verdicts` table, and the underlying `findings` as JSON.
    Result: one row per repository, including those with no scannable files.
    """
    workspace = Workspace(spark, data_dir, output_dir, checkout)
    # Scanning every version in place is cheaper than shuffling file contents to drop old versions first.
    versions_df = repositories.scanned_versions(
        workspace.table("source_files", spread=True), extensions
    )
    latest_df = checkpoint_to_shared_dir(source_trees.get_latest_versions(versions_df))
    verdicts_df = repositories.gate_verdicts(
        latest_df, workspace.source_paths().select("repo")
    )
    with workspace.publish("ci_quality_gate") as folder:
        saved_verdicts_df, _ = run_concurrently(
            spark,
            lambda: folder.write_table("verdicts", verdicts_df),
            lambda: folder.write_reports(
                findings=line_scan.explained(
                    line_scan.as_findings(latest_df, col("hits"))
                )
            ),
        )
    return saved_verdicts_df


def custom_rule_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checkout: str | None = None,
) -> DataFrame:
    """Scan every source line against user-defined rules.

    A rule may be limited to certain file extensions, and may specify text that suppresses a match on a line.
    Rules that fail to compile are reported and skipped, so one typo cannot fail the scan for everyone.

    Input: also `scan_rules` and `cwe_catalog`.
    Output: `invalid_rules`, with the reason for each.
    Result: one row per file, line and matching rule, with the catalog's severity (MEDIUM by default).
    """
    workspace = Workspace(spark, data_dir, output_dir, checkout)
    rules_df = workspace.table("scan_rules")
    with workspace.publish("custom_rule_scan") as folder:
        folder.write_reports(invalid_rules=line_scan.invalid_rules(rules_df))
    matches_df = line_scan.custom_rule_hits(
        source_trees.texts(workspace.table("source_files", spread=True)), rules_df
    )
    return with_severity(matches_df, workspace.table("cwe_catalog")).fillna(
        DEFAULT_SEVERITY, ["severity"]
    )


def weakness_exposure(
    spark: SparkSession, data_dir: str, *, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Join each repository's rule findings with advisory statistics for the same CWEs.

    This shows which of a repository's weaknesses are common, severe or recently reported in the wild.
    The mean score excludes unscored advisories, and "recent" means the 30 days up to `as_of`.

    Input: also `advisory_store`.
    Result: one row per repository and CWE detected by `ci_rule_scan`.
    """
    workspace = Workspace(spark, data_dir)
    files_df = source_trees.texts(
        workspace.table("source_files", spread=True).filter(is_scannable())
    )
    return repositories.exposure(
        line_scan.rule_findings(files_df), workspace.table("advisory_store"), as_of
    )
