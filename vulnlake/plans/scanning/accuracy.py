"""End-to-end evaluation of the scanners on held-out labelled snippets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    when,
)

from vulnlake.functions import window_rules
from vulnlake.functions.columns import alias_columns, let, safe_divide, record
from vulnlake.functions.decisions import FINDING_THRESHOLD
from vulnlake.functions.patterns import SearchableText, prepare_searchable_text
from vulnlake.operators.counting import count_by
from vulnlake.operators.line_scan import built_in_hits
from vulnlake.operators.metrics import OUTCOMES, detection_metrics, outcome_counts
from vulnlake.plans.scanning import two_stage
from vulnlake.plans.training.two_stage import load_window_scores
from vulnlake.session import checkpoint_to_shared_dir
from vulnlake.sources.workspace import Workspace


def _detected_cwe_by_scanner(code: SearchableText) -> dict[str, Column]:
    """Map each scanner to the CWE it detects in a scored window, or null if it has no finding."""
    probability = col("probability")
    top_cwe = col("top_cwe")

    def cascade_cwe(verdict: Column, is_model_finding: Column) -> Column:
        def resolve_cwe(rule_verdict: Column) -> Column:
            return when(
                (rule_verdict == window_rules.UNDECIDED) & is_model_finding, top_cwe
            ).otherwise(window_rules.verdict_cwe(rule_verdict))

        return let(verdict, resolve_cwe)

    has_overlap_finding = two_stage.has_enough_code(
        code.text
    ) & two_stage.is_overlap_finding(code.text)
    return {
        "ci_rule_scan": array_min(built_in_hits(code.text))["cwe_id"],
        "balanced_scan": cascade_cwe(
            window_rules.balanced_verdict(code),
            two_stage.is_balanced_model_finding(code),
        ),
        "context_scan": cascade_cwe(
            window_rules.context_verdict(code), probability >= FINDING_THRESHOLD
        ),
        "two_stage_scan": when(probability >= two_stage.EVEN_THRESHOLD, top_cwe),
        "overlap_model_scan": when(has_overlap_finding, top_cwe),
    }


def _compute_verdicts(workspace: Workspace) -> DataFrame:
    snippets_df = workspace.table("code_samples", spread=True).select(
        "sample_id", "code", lit("").alias("file_path")
    )
    scored_df, code = prepare_searchable_text(
        snippets_df.join(load_window_scores(workspace), "sample_id")
    )
    detections = [
        record(scanner=lit(name), found_cwe=cwe_id)
        for name, cwe_id in _detected_cwe_by_scanner(code).items()
    ]
    return scored_df.select("*", inline(array(*detections))).select(
        "scanner",
        "sample_id",
        col("label").alias("is_vulnerable"),
        "cwe_id",
        "split",
        "probability",
        col("top_cwe").alias("predicted_cwe"),
        "cwe_confidence",
        isnotnull("found_cwe").alias("flagged"),
        "found_cwe",
    )


def scanner_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare five scanners end to end, including their filters, rules and models, on held-out snippets.

    Each scanner treats a snippet as a single window, using the scores and split from `two_stage_training`.

    Input: `code_samples`.
    Output: the scanner `comparison`, finding counts `by_cwe`, and the `false_alarms` (false positives)
    and `misses` (false negatives).
    Result: one row per scanner and snippet; the columns from `tp` onward are the scanner's test set metrics.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    verdicts_df = checkpoint_to_shared_dir(_compute_verdicts(workspace))
    is_test = col("split") == "test"
    is_vulnerable = col("is_vulnerable")
    is_flagged = col("flagged")
    count_exprs = {
        **outcome_counts(is_vulnerable, is_flagged, weight=is_test.cast("bigint")),
        "named_right": count_if(
            is_test & is_vulnerable & (col("found_cwe") == col("cwe_id"))
        ),
    }
    metric_exprs = {
        **detection_metrics(),
        "cwe_accuracy": safe_divide(col("named_right"), col("tp")),
    }
    metrics_df = (
        verdicts_df.groupBy("scanner")
        .agg(*alias_columns(count_exprs))
        .select("scanner", *OUTCOMES, *alias_columns(metric_exprs))
    )
    metrics_df = checkpoint_to_shared_dir(metrics_df)
    test_df = verdicts_df.filter(is_test)
    with workspace.publish("scanner_accuracy") as folder:
        folder.write_reports(
            comparison=metrics_df,
            by_cwe=count_by(
                verdicts_df.filter(is_flagged), "scanner", "split", "found_cwe"
            ),
            false_alarms=test_df.filter(is_flagged & ~is_vulnerable),
            misses=test_df.filter(is_vulnerable & ~is_flagged),
        )
    return verdicts_df.join(broadcast(metrics_df), "scanner")
