"""Decisions and evaluation metrics from `model_scores`, the log of deployed models' predictions on code chunks.

Duplicate log rows are counted once. Metrics are computed on the chunks that have a
`reviewed_label`, and a chunk is positive if that label is not SAFE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vulnlake.functions.decisions import FINDING_THRESHOLD
from vulnlake.operators import metrics, score_log
from vulnlake.session import checkpoint_to_shared_dir
from vulnlake.sources.workspace import Workspace


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("model_scores")


def score_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the code model's and the advisory model's scores into one decision and severity per chunk.

    The advisory model's weight decreases as the code model's confidence increases.

    Result: one row per chunk scored by the code model.
    """
    return score_log.compute_fused_decisions(_load_score_log(spark, data_dir))


def two_stage_decisions(
    spark: SparkSession, data_dir: str, *, threshold: float = FINDING_THRESHOLD
) -> DataFrame:
    """Convert logged scores into findings, assigning a CWE under both a strict and a lenient rule.

    The most probable CWE is assigned if its probability exceeds 0.5 (strict) or 0.4 (lenient).

    Result: one row per chunk whose code score is at or above the threshold.
    """
    return score_log.classify_findings(_load_score_log(spark, data_dir), threshold)


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Rank the deployed detectors by F1, treating scores at or above the threshold as positive predictions.

    Output: `comparison` as CSV, best model first.
    Result: one row per model, with its confusion counts, accuracy, precision, recall, F1, kappa, MCC and exact ROC AUC.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    score_counts = metrics.count_by_score(
        score_log.get_labelled_scores(workspace.table("model_scores"))
    )
    leaderboard = checkpoint_to_shared_dir(
        metrics.build_leaderboard(score_counts, col("score") >= threshold)
    )
    with workspace.publish("model_leaderboard") as folder:
        folder.write_ranking("comparison", leaderboard, "f1_rank")
    return leaderboard


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves of each deployed detector, for threshold selection.

    Result: one row per model and distinct score, with the metrics at that score as an inclusive threshold.
    """
    return metrics.compute_roc_pr_curves(
        metrics.count_by_score(
            score_log.get_labelled_scores(_load_score_log(spark, data_dir))
        )
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's confusion matrix of true versus predicted CWE classes.

    Result: one row per model and ordered pair of its classes, including zero counts.
    """
    pair_counts = checkpoint_to_shared_dir(
        metrics.count_label_pairs(
            score_log.get_labelled_predictions(_load_score_log(spark, data_dir))
        )
    )
    return metrics.confusion_matrix(pair_counts).withColumnRenamed("rows", "chunks")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and one-vs-rest AUC per deployed model and CWE class.

    Result: one row per model and class, plus two rows per model for the 'macro' and 'weighted' averages.
    """
    predictions = score_log.get_labelled_predictions(
        _load_score_log(spark, data_dir), "class_probs"
    )
    return metrics.classification_report(checkpoint_to_shared_dir(predictions))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each detector's ROC AUC and score quartiles from sketches, for low-cost routine monitoring.

    Result: one row per model, with exact class counts and an AUC within 0.0025 of the exact value.
    """
    return metrics.estimate_auc(
        score_log.get_labelled_scores(_load_score_log(spark, data_dir))
    )
