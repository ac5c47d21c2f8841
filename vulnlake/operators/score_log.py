"""Queries over the log of code chunk scores from deployed models. Duplicate rows for a `score_id` count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, size

from vulnlake.functions import decisions
from vulnlake.functions.columns import alias_columns, evaluate_once, nan_to_null
from vulnlake.functions.taxonomy import SAFE


def _filter_valid_code_scores(log_df: DataFrame) -> DataFrame:
    return log_df.filter(col("p_code").isNotNull() & ~isnan("p_code"))


def get_labelled_scores(log_df: DataFrame) -> DataFrame:
    """Return (score_id, model, score, positive) for each scored chunk with a ground-truth label."""
    is_positive = col("reviewed_label") != SAFE
    reviewed_df = _filter_valid_code_scores(log_df).filter(
        col("reviewed_label").isNotNull()
    )
    return reviewed_df.select(
        "score_id", "model", col("p_code").alias("score"), is_positive.alias("positive")
    ).distinct()


def get_labelled_predictions(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return (score_id, model, true_label, predicted_label) and `extra_columns` for each chunk with both labels."""
    return (
        log_df.filter(col("reviewed_label").isNotNull())
        .withColumn(
            "class_probs",
            evaluate_once(decisions.drop_null_entries(col("class_probs"))),
        )
        .filter(size("class_probs") > 0)
        .withColumn(
            "predicted_label", decisions.argmax_entry(col("class_probs"))["label"]
        )
        .select(
            "score_id",
            "model",
            col("reviewed_label").alias("true_label"),
            "predicted_label",
            *extra_columns,
        )
        .distinct()
    )


def compute_fused_decisions(log_df: DataFrame) -> DataFrame:
    """Compute the `decisions.fuse_model_scores` columns for each chunk scored by the code model."""
    scores_df = (
        _filter_valid_code_scores(log_df)
        .select("score_id", "p_code", "p_text", "text_class")
        .distinct()
    )
    decision_columns = decisions.fuse_model_scores(
        col("p_code"), nan_to_null(col("p_text")), col("text_class")
    )
    return scores_df.select("score_id", *alias_columns(decision_columns))


def classify_findings(log_df: DataFrame, threshold: float) -> DataFrame:
    """Assign a CWE under both the strict and lenient rules to each chunk scoring at or above `threshold`."""
    weakness_probs = F.filter(
        decisions.drop_null_entries(col("class_probs")),
        lambda entry: entry["label"] != SAFE,
    )
    score_columns = (col("p_code"), col("top.label"), col("top.p"))
    strict_cwe, _ = decisions.assign_weakness(*score_columns, lenient=False)
    lenient_cwe, lenient_confidence = decisions.assign_weakness(
        *score_columns, lenient=True
    )
    finding_columns = {
        "cwe_id": strict_cwe,
        "severity": decisions.weakness_severity(strict_cwe),
        "lenient_cwe_id": lenient_cwe,
        "lenient_confidence": lenient_confidence,
    }
    flagged_df = _filter_valid_code_scores(log_df).filter(col("p_code") >= threshold)
    return (
        flagged_df.withColumn("top", decisions.argmax_entry(weakness_probs))
        .select("score_id", *alias_columns(finding_columns))
        .distinct()
    )
