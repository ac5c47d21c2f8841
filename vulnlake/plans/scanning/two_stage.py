"""Scans of `source_files` with two-stage models: a detector flags vulnerable code, and a classifier predicts the CWE.

The scans differ in their precision/recall trade-off. Each loads the saved models, training them on
`code_samples` first if there are none, and writes the scored chunks to the `chunks` table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from vulnlake.functions import decisions, window_rules
from vulnlake.functions.columns import alias_columns
from vulnlake.functions.decisions import BY_MODEL, BY_RULE, FINDING_THRESHOLD
from vulnlake.functions.patterns import SearchableText, prepare_searchable_text
from vulnlake.functions.taxonomy import severity_sort_key
from vulnlake.functions.text import has_content
from vulnlake.ml.saved_models import TwoStageModel
from vulnlake.operators import chunking
from vulnlake.operators.catalog import with_severity
from vulnlake.operators.counting import count_by
from vulnlake.operators.source_trees import SERVER_EXTENSIONS, WEB_EXTENSIONS
from vulnlake.plans.chunking.files import chunk_source_files
from vulnlake.plans.scanning.rules import (
    compute_balanced_verdicts,
    compute_context_verdicts,
)
from vulnlake.plans.scanning.scoring import (
    LOCATION,
    LONG_EXCERPT,
    SHORT_EXCERPT,
    excerpt,
    mark_reported,
)
from vulnlake.plans.training.two_stage import (
    load_or_train_flag_detector,
    load_or_train_segment_model,
    load_or_train_segment_classifier,
    load_or_train_window_model,
)
from vulnlake.sources.workspace import Workspace

EVEN_THRESHOLD, LOW_THRESHOLD = 0.5, 0.4
_SCORE_COLUMNS = ("probability", "top_cwe", "cwe_confidence")
_FINDING_COLUMNS = ("cwe_id", "confidence", "detection_method", "severity")


def is_balanced_model_finding(
    code: SearchableText, threshold: float = EVEN_THRESHOLD
) -> Column:
    """Return whether the model scores of an undecided window qualify as a finding in `balanced_scan`."""
    is_unconfirmed_xss = window_rules.is_xss_without_sink(
        code, col("top_cwe"), col("cwe_confidence")
    )
    return (col("probability") >= threshold) & ~is_unconfirmed_xss


def has_enough_code(code: Column) -> Column:
    """Return whether a window contains enough code for `overlap_model_scan` to score it."""
    return has_content(code, 5) & ~window_rules.has_only_closing_braces(code)


def is_overlap_finding(code: Column, threshold: float = LOW_THRESHOLD) -> Column:
    """Return whether a window's model scores qualify as a finding in `overlap_model_scan`."""
    is_boilerplate_xss = window_rules.is_xss_in_boilerplate(
        code, col("top_cwe"), col("cwe_confidence")
    )
    return (col("probability") >= threshold) & ~is_boilerplate_xss


def _score_undecided_windows(
    windows_df: DataFrame, model: TwoStageModel, threshold: float
) -> DataFrame:
    """Score only the windows the rules left undecided, and predict a CWE only at or above `threshold`.

    Decided windows skip inference and are featurized as empty code, which is cheaper than chunking the files twice.
    """
    is_undecided = col("verdict") == window_rules.UNDECIDED
    masked_df = windows_df.withColumns(
        {"window": col("code"), "code": when(is_undecided, col("code"))}
    )
    return model.score(masked_df, threshold, only=is_undecided).withColumn(
        "code", col("window")
    )


def _coalesce_findings(
    windows_df: DataFrame, is_model_finding: Column, excerpt_length: int | None
) -> DataFrame:
    """Use each window's rule finding, falling back to the model finding where `is_model_finding` is true, else null."""
    verdict = col("verdict")
    method = col("detection_method")
    rule_cwe = window_rules.verdict_cwe(verdict)
    rule_confidence = window_rules.verdict_confidence(verdict)
    classified_df = windows_df.withColumn(
        "detection_method",
        when(rule_cwe.isNotNull(), BY_RULE).when(is_model_finding, BY_MODEL),
    )
    return classified_df.select(
        *LOCATION,
        verdict,
        "probability",
        "cwe_confidence",
        when(method == BY_MODEL, col("top_cwe")).otherwise(rule_cwe).alias("cwe_id"),
        when(method == BY_MODEL, col("probability"))
        .otherwise(rule_confidence)
        .alias("confidence"),
        method,
        excerpt(method.isNotNull(), excerpt_length),
    )


def balanced_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = EVEN_THRESHOLD,
) -> DataFrame:
    """Scan web code with noise filters, then broad rules, then the models; report the first finding per file and CWE.

    The models score only the windows that `balanced_rule_cascade` leaves undecided. A low-confidence
    cross-site scripting (XSS) prediction is kept only if the code contains a sink that writes to a page.

    Input: also `cwe_catalog`, for severities.
    Output: the reported `findings`, one per file and CWE, and their counts `by_method`.
    Result: one row per window; the finding columns are null for windows without a finding.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    scored_df, code = prepare_searchable_text(
        _score_undecided_windows(
            compute_balanced_verdicts(workspace),
            load_or_train_window_model(workspace),
            0.0,
        )
    )
    classified_df = _coalesce_findings(
        scored_df, is_balanced_model_finding(code, threshold), SHORT_EXCERPT
    )
    with workspace.publish("balanced_scan") as folder:
        chunks_df = folder.write_table(
            "chunks", with_severity(classified_df, workspace.table("cwe_catalog"))
        )
        marked_df = mark_reported(
            chunks_df, col("cwe_id").isNotNull(), "cwe_id", ["line_start"]
        )
        reported_df = marked_df.filter("reported").select(
            *LOCATION, *_FINDING_COLUMNS, "code_snippet"
        )
        folder.write_reports(
            findings=reported_df, by_method=count_by(reported_df, "detection_method")
        )
    return marked_df.select(
        "file_id",
        "line_start",
        "verdict",
        "probability",
        "cwe_confidence",
        *_FINDING_COLUMNS,
        "reported",
    )


def context_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = FINDING_THRESHOLD,
) -> DataFrame:
    """Scan web code for high precision: skip boilerplate, apply two strict rules, and keep only confident predictions.

    The models score only the windows that `context_rule_cascade` leaves undecided. Windows do not
    overlap, so findings are reported without deduplication.

    Input: also `cwe_catalog`, for severities.
    Output: the `findings` with their untruncated code, and their counts `by_method`.
    Result: one row per window; the finding columns are null for windows without a finding.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    scored_df = _score_undecided_windows(
        compute_context_verdicts(workspace),
        load_or_train_window_model(workspace),
        threshold,
    )
    classified_df = _coalesce_findings(
        scored_df, col("probability") >= threshold, excerpt_length=None
    )
    with workspace.publish("context_scan") as folder:
        chunks_df = folder.write_table(
            "chunks", with_severity(classified_df, workspace.table("cwe_catalog"))
        )
        findings_df = chunks_df.filter(col("cwe_id").isNotNull()).select(
            *LOCATION, *_FINDING_COLUMNS, "code_snippet"
        )
        folder.write_reports(
            findings=findings_df, by_method=count_by(findings_df, "detection_method")
        )
    return chunks_df.select(
        "file_id", "line_start", "verdict", "probability", *_FINDING_COLUMNS
    )


def two_stage_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = EVEN_THRESHOLD,
) -> DataFrame:
    """Score all server and browser code in 20-line windows, without any rules, and predict the CWE of each finding.

    Input: also `cwe_catalog`, for severities.
    Output: the `findings`, most severe first, and their counts `by_severity` and `by_cwe`.
    Result: one row per window; CWE and severity are null below the threshold.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    windows_df = chunk_source_files(
        workspace,
        chunking.line_windows(size=20, step=20),
        (*SERVER_EXTENSIONS, ".ts", ".jsx", ".tsx"),
    )
    scored_df = load_or_train_window_model(workspace).score(windows_df, threshold)
    is_finding = col("probability") >= threshold
    prediction_cols = {
        "is_finding": is_finding,
        "cwe_id": col("top_cwe"),
        "cwe_confidence": col("cwe_confidence"),
    }
    classified_df = scored_df.select(
        *LOCATION, "probability", *alias_columns(prediction_cols), excerpt(is_finding)
    )
    with workspace.publish("two_stage_scan") as folder:
        chunks_df = folder.write_table(
            "chunks", with_severity(classified_df, workspace.table("cwe_catalog"))
        )
        findings_df = chunks_df.filter("is_finding").drop("is_finding")
        folder.write_reports(
            findings=findings_df.orderBy(
                severity_sort_key(col("severity")), "file_id", "line_start"
            ),
            by_severity=count_by(findings_df, "severity"),
            by_cwe=count_by(findings_df, "cwe_id"),
        )
    return chunks_df.drop("repo", "file_path", "code_snippet")


def overlap_model_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = LOW_THRESHOLD,
) -> DataFrame:
    """Scan web code for high recall: models only, a low threshold, and three overlapping windows per line.

    Cross-site scripting (XSS) predictions are suppressed for plain getters and, at low confidence,
    for template-escaped values.

    Output: the reported `findings`, keeping the highest-probability one per file and CWE.
    Result: one row per 50-line window that contains enough code to score.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    windows_df = chunk_source_files(
        workspace, chunking.line_windows(size=50, step=16), (*WEB_EXTENSIONS, ".jsp")
    )
    scored_df = load_or_train_window_model(workspace).score(
        windows_df.filter(has_enough_code(col("code")))
    )
    prediction_cols = {
        "is_finding": is_overlap_finding(col("code"), threshold),
        "cwe_id": col("top_cwe"),
    }
    is_finding = col("is_finding")
    classified_df = scored_df.withColumns(prediction_cols).select(
        *LOCATION,
        "probability",
        "cwe_id",
        "cwe_confidence",
        is_finding,
        excerpt(is_finding, LONG_EXCERPT),
    )
    with workspace.publish("overlap_model_scan") as folder:
        chunks_df = folder.write_table("chunks", classified_df)
        marked_df = mark_reported(
            chunks_df, is_finding, "cwe_id", [desc("probability"), "line_start"]
        )
        reported_df = marked_df.filter("reported").drop("is_finding", "reported")
        folder.write_reports(
            findings=reported_df.withColumn(
                "severity", decisions.weakness_severity(col("cwe_id"))
            )
        )
    return marked_df.drop("repo", "file_path", "line_end", "code_snippet")


def segment_model_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = FINDING_THRESHOLD,
    lenient: bool = False,
) -> DataFrame:
    """Score function-sized segments of files in any language, and assign a CWE only at high confidence.

    Uses the models from `segment_model_training`. `lenient` lowers the confidence required to assign
    a CWE, as in `two_stage_decisions`.

    Output: the `findings`.
    Result: one row per segment of `marker_segments`; CWE and severity are null below the threshold.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    scored_df = load_or_train_segment_model(workspace).score(
        chunk_source_files(workspace, chunking.marker_segments)
    )
    is_finding = col("probability") >= threshold
    cwe_id, confidence = decisions.assign_weakness(*map(col, _SCORE_COLUMNS), lenient)
    finding_cols = {
        "cwe_id": cwe_id,
        "severity": decisions.weakness_severity(cwe_id),
        "confidence": confidence,
    }
    classified_df = scored_df.select(
        *LOCATION,
        *_SCORE_COLUMNS,
        is_finding.alias("is_finding"),
        *(when(is_finding, value).alias(name) for name, value in finding_cols.items()),
        excerpt(is_finding),
    )
    with workspace.publish("segment_model_scan") as folder:
        chunks_df = folder.write_table("chunks", classified_df)
        folder.write_reports(
            findings=chunks_df.filter("is_finding").select(
                *LOCATION, *finding_cols, "code_snippet"
            )
        )
    return chunks_df.drop("repo", "file_path", "confidence", "code_snippet")


def paired_model_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = FINDING_THRESHOLD,
    detector_only: bool = False,
) -> DataFrame:
    """Scan segments of any file with a detector and a CWE classifier that were trained separately.

    The detector uses risk flags and character n-grams up to length 3; its `accuracy` on both splits is
    saved with it under `flag_detector`. Only its positives are passed to stage two of `segment_model_training`,
    which uses its own features. With `detector_only`, all findings are labelled CWE-Unknown.

    Output: the `findings` with their weakness names.
    Result: one row per segment between function markers; the columns after `is_finding` are null unless it is true.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    is_finding = col("probability") >= threshold
    segments_df = chunk_source_files(
        workspace, partial(chunking.marker_segments, at_classes=False)
    )
    scored_df = (
        load_or_train_flag_detector(workspace)
        .detect(segments_df)
        .withColumn("code", when(is_finding, col("code")))
    )
    cwe_id, confidence = decisions.assign_weakness(
        *map(col, _SCORE_COLUMNS), lenient=True
    )
    finding_cols = {
        "cwe_id": cwe_id,
        "confidence": confidence,
        "severity": decisions.weakness_severity(cwe_id),
    }
    with workspace.publish("paired_model_scan") as folder:
        chunks_df = folder.write_table(
            "chunks", scored_df.select(*LOCATION, "probability", "code")
        )
        findings_df = chunks_df.filter(is_finding)
        if detector_only:
            findings_df = findings_df.selectExpr(
                "*", "string(NULL) AS top_cwe", "double(NULL) AS cwe_confidence"
            )
        else:
            findings_df = load_or_train_segment_classifier(workspace).name_weakness(
                findings_df
            )
        findings_df = folder.write_table(
            "hits",
            findings_df.select(
                *LOCATION,
                *_SCORE_COLUMNS,
                *alias_columns(finding_cols),
                excerpt(is_finding),
            ),
        )
        folder.write_reports(
            findings=findings_df.withColumn(
                "weakness", decisions.weakness_name(col("cwe_id"))
            )
        )
    all_segments_df = findings_df.unionByName(
        chunks_df.filter(~is_finding), allowMissingColumns=True
    )
    span_cols = ("file_id", "line_start", "line_end")
    return all_segments_df.select(
        *span_cols,
        "probability",
        is_finding.alias("is_finding"),
        *_SCORE_COLUMNS[1:],
        *finding_cols,
    )
