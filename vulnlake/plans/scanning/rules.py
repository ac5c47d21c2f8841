"""Rule-based verdicts and labels for chunks of `source_files` and snippets in `code_samples`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, inline, lit

from vulnlake.functions import weakness_rules, window_rules
from vulnlake.functions.columns import alias_columns, evaluate_once, record
from vulnlake.functions.patterns import SearchableText, prepare_searchable_text
from vulnlake.operators import chunking
from vulnlake.operators.metrics import OUTCOMES, detection_metrics, outcome_counts
from vulnlake.operators.source_trees import C_EXTENSIONS, WEB_EXTENSIONS
from vulnlake.plans.chunking.files import chunk_source_files
from vulnlake.plans.features.code import load_searchable_samples
from vulnlake.sources.workspace import Workspace

OVERLAPPING_WINDOWS = chunking.line_windows(size=30, step=15)
ADJACENT_WINDOWS = chunking.line_windows(size=30, step=30)


def _chunk_web_files(
    workspace: Workspace, chunker: chunking.Chunker
) -> tuple[DataFrame, SearchableText]:
    return prepare_searchable_text(
        chunk_source_files(workspace, chunker, WEB_EXTENSIONS)
    )


def compute_balanced_verdicts(workspace: Workspace) -> DataFrame:
    """Return half-overlapping windows of web code with a `verdict` from the noise filter and the broad rules."""
    windows_df, code = _chunk_web_files(workspace, OVERLAPPING_WINDOWS)
    return windows_df.withColumn(
        "verdict", evaluate_once(window_rules.balanced_verdict(code))
    )


def compute_context_verdicts(workspace: Workspace) -> DataFrame:
    """Return non-overlapping windows of web code with a `verdict` from the boilerplate filter and the strict rules."""
    windows_df, code = _chunk_web_files(workspace, ADJACENT_WINDOWS)
    return windows_df.withColumn(
        "verdict", evaluate_once(window_rules.context_verdict(code))
    )


def window_noise_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the windows of web code to skip: trivial fragments, imports, comments and plain configuration.

    Result: one row per half-overlapping 30-line window, with the `reason` to skip it, or 'keep'.
    """
    windows_df, code = _chunk_web_files(Workspace(spark, data_dir), OVERLAPPING_WINDOWS)
    return windows_df.select(
        "file_id", "line_start", window_rules.noise_reason(code).alias("reason")
    )


def balanced_rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the noise filter, then assign each window of web code the verdict of the first matching broad rule.

    The rules check for SQL injection, command injection, path traversal and credentials, in that
    order. They favour recall; `balanced_scan` passes the 'undecided' windows to its models.

    Result: one row per half-overlapping 30-line window.
    """
    verdict = col("verdict")
    return compute_balanced_verdicts(Workspace(spark, data_dir)).select(
        "file_id",
        "line_start",
        verdict,
        window_rules.verdict_cwe(verdict).alias("cwe_id"),
        window_rules.verdict_confidence(verdict).alias("confidence"),
    )


def context_rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the framework boilerplate filter, then classify each window of web code with two strict injection rules.

    This cascade favours precision; `context_scan` passes the 'undecided' windows to its models.

    Result: one row per 30-line window.
    """
    cwe_id = window_rules.verdict_cwe(col("verdict")).alias("cwe_id")
    return compute_context_verdicts(Workspace(spark, data_dir)).select(
        "file_id", "line_start", "verdict", cwe_id
    )


def c_weakness_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each C chunk with its probable memory and input CWEs, which a binary detector cannot identify.

    Result: one row per chunk of `c_chunks`, with the CWEs of all matching rules, or CWE-Unknown if none match.
    """
    chunks_df, code = prepare_searchable_text(
        chunk_source_files(
            Workspace(spark, data_dir), chunking.c_functions, C_EXTENSIONS
        )
    )
    return chunks_df.select(
        "file_id",
        "chunk_index",
        weakness_rules.c_weaknesses(code).alias("probable_cwes"),
    )


def snippet_weakness_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each snippet with the web weaknesses it contains that have no visible mitigation.

    Result: one row per snippet, with up to seven CWEs.
    """
    samples_df, code = load_searchable_samples(Workspace(spark, data_dir))
    return samples_df.select(
        "sample_id", weakness_rules.web_weaknesses(code).alias("cwes")
    )


def vulnerability_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each snippet's most likely vulnerability type under two rule priority orders.

    Result: one row per snippet. `vuln_type` and `cwe_id` use the priority order of `hybrid_scan`, and
    `alt_type` uses that of `function_model_scan`.
    """
    samples_df, code = load_searchable_samples(Workspace(spark, data_dir))
    return samples_df.withColumn(
        "vuln_type", evaluate_once(weakness_rules.classify_flaw(code))
    ).select(
        "sample_id",
        "vuln_type",
        weakness_rules.flaw_type_to_cwe(col("vuln_type")).alias("cwe_id"),
        weakness_rules.classify_server_flaw(code).alias("alt_type"),
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each web weakness rule against the snippet labels, to estimate the reliability of mined labels.

    Result: one row for each of the seven rules, with its confusion matrix counts, precision, recall, F1
    and false positive rate.
    """
    samples_df, code = load_searchable_samples(Workspace(spark, data_dir))
    label = col("cwe_id")
    counts_per_rule = [
        record(
            cwe_id=lit(rule_cwe),
            **outcome_counts(label == rule_cwe, array_contains("cwes", rule_cwe)),
        )
        for rule_cwe in weakness_rules.WEB_WEAKNESS_PATTERNS
    ]
    return (
        samples_df.filter(label.isNotNull())
        .withColumn("cwes", evaluate_once(weakness_rules.web_weaknesses(code)))
        .agg(array(*counts_per_rule).alias("rules"))
        .select(inline("rules"))
        .select("cwe_id", *OUTCOMES, *alias_columns(detection_metrics()))
    )
