"""Evaluation metrics for classifiers.

Rows are first aggregated by distinct score or label pair. Curves and AUC are then computed from
bucketed running sums, so a model's scores are never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from vulnlake.functions.arrays import array_sum
from vulnlake.functions.columns import (
    alias_columns,
    complex_literal,
    to_flag,
    fill_null,
    safe_divide,
    record,
)
from vulnlake.operators.ranking import add_running_sums
from vulnlake.session import checkpoint_to_shared_dir

OUTCOMES = ("tp", "fp", "fn", "tn")
CLASS_METRICS = ("precision", "recall", "f1", "auc")
# This quantile count per class and sketch accuracy bound the error of the estimated AUC at 0.0025.
AUC_QUANTILES = 500
SKETCH_ACCURACY = 10_000


def outcome_counts(
    actual: Column, predicted: Column, weight: Column | int = 1
) -> dict[str, Column]:
    """Return aggregate expressions for the tp, fp, fn and tn counts, weighting each row by `weight`."""
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return {
        name: fill_null(F.sum(when(condition, weight)), 0)
        for name, condition in zip(OUTCOMES, conditions)
    }


def binary_metrics() -> dict[str, Column]:
    """Return metric expressions over the tp, fp, fn and tn columns. A zero denominator yields 0."""
    tp, fp, fn, tn = (col(name).cast("double") for name in OUTCOMES)
    determinant = tp * tn - fp * fn
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "kappa": safe_divide(
            2 * determinant, (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
        ),
        "mcc": safe_divide(
            determinant, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
    }


def detection_metrics() -> dict[str, Column]:
    """Return the scanner metrics: precision, recall and F1 from `binary_metrics`, plus false positive rate."""
    metrics = {
        name: value
        for name, value in binary_metrics().items()
        if name in ("precision", "recall", "f1")
    }
    return {
        **metrics,
        "false_positive_rate": safe_divide(col("fp"), col("fp") + col("tn")),
    }


def count_by_score(scores_df: DataFrame) -> DataFrame:
    """Count `positives` and `negatives` per model and distinct score from (model, score, positive) rows."""
    positive = col("positive")
    counts = {"positives": count_if(positive), "negatives": count_if(~positive)}
    return checkpoint_to_shared_dir(
        scores_df.groupBy("model", "score").agg(*alias_columns(counts))
    )


def _add_cumulative_counts(counts_df: DataFrame, by: list[str]) -> DataFrame:
    return add_running_sums(counts_df, by, "score", ["positives", "negatives"])


def _area_under_roc() -> Column:
    """Return a ROC AUC aggregate: the fraction of positive-negative pairs ranked correctly, with ties as half."""
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    return try_divide(
        F.sum(col("positives") * negatives_below),
        F.sum("positives").cast("double") * F.sum("negatives"),
    )


def compute_roc_pr_curves(counts_df: DataFrame) -> DataFrame:
    """Compute one ROC and precision-recall point per model and distinct score from `count_by_score` output."""
    tp, fp = (
        col(f"{name}_total") - col(f"{name}_so_far") + col(name)
        for name in ("positives", "negatives")
    )
    curve_columns = {
        "threshold": col("score"),
        "tp": tp,
        "fp": fp,
        "recall": try_divide(tp, col("positives_total")),
        "false_positive_rate": try_divide(fp, col("negatives_total")),
        "precision": tp / (tp + fp),
    }
    return _add_cumulative_counts(counts_df, ["model"]).select(
        "model", *alias_columns(curve_columns)
    )


def build_leaderboard(counts_df: DataFrame, is_flagged: Column) -> DataFrame:
    """Compute each model's confusion counts, metrics and F1 rank from `count_by_score` output.

    `is_flagged` is the condition on the score that marks a positive prediction.
    """

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    outcomes = {
        "tp": sum_if("positives", is_flagged),
        "fp": sum_if("negatives", is_flagged),
        "fn": sum_if("positives", ~is_flagged),
        "tn": sum_if("negatives", ~is_flagged),
    }
    return (
        _add_cumulative_counts(counts_df, ["model"])
        .groupBy("model")
        .agg(*alias_columns(outcomes), _area_under_roc().alias("roc_auc"))
        .select("model", *OUTCOMES, *alias_columns(binary_metrics()), "roc_auc")
        .withColumn("f1_rank", row_number().over(Window.orderBy(desc("f1"), "model")))
    )


def count_label_pairs(predictions_df: DataFrame, *by: str) -> DataFrame:
    """Count `rows` per model and observed (`true_label`, `predicted_label`) pair."""
    return predictions_df.groupBy("model", *by, "true_label", "predicted_label").agg(
        count("*").alias("rows")
    )


def confusion_matrix(pair_counts_df: DataFrame) -> DataFrame:
    """Build each model's full confusion matrix, including zero cells, from `count_label_pairs` output.

    The self-join is on a model's distinct classes rather than its rows, so it yields exactly one row per cell.
    """
    classes_df = pair_counts_df.select(
        "model", explode(array("true_label", "predicted_label")).alias("label")
    ).distinct()
    cells_df = classes_df.toDF("model", "true_label").join(
        classes_df.toDF("model", "predicted_label"), "model"
    )
    return cells_df.join(pair_counts_df, cells_df.columns, "left").fillna(0, ["rows"])


def compute_class_metrics(pair_counts_df: DataFrame, *by: str) -> DataFrame:
    """Compute support, precision, recall and F1 per model and class from `count_label_pairs` output."""
    label, row_count = col("label"), col("rows")
    is_true = label == col("true_label")
    is_predicted = label == col("predicted_label")
    tp, support, predicted = (
        F.sum(to_flag(cond) * row_count)
        for cond in (is_true & is_predicted, is_true, is_predicted)
    )
    metrics = {
        "support": support,
        "precision": safe_divide(tp, predicted),
        "recall": safe_divide(tp, support),
        "f1": safe_divide(2 * tp, support + predicted),
    }
    exploded_df = pair_counts_df.withColumn(
        "label", explode(array_distinct(array("true_label", "predicted_label")))
    )
    return exploded_df.groupBy("model", *by, "label").agg(*alias_columns(metrics))


def support_weighted(measure: str) -> Column:
    """Return an aggregate for the support-weighted mean of a metric across classes, ignoring nulls."""
    value, support = col(measure), col("support")
    return try_divide(F.sum(value * support), F.sum(when(value.isNotNull(), support)))


def _compute_one_vs_rest_auc(
    predictions_df: DataFrame, classes_df: DataFrame
) -> DataFrame:
    """Compute one-vs-rest AUC per model and class, treating a missing class probability as 0.

    Only listed probabilities are exploded into rows. Missing ones are counted at score 0 by
    subtracting the rows that list the class from the model's total.
    """
    entries = sort_array("class_probs")
    max_entry_per_label = F.filter(
        "entries",
        lambda entry, index: ~entry["label"].eqNullSafe(
            get("entries", index + 1)["label"]
        ),
    )
    is_true = col("label") == col("true_label")
    listed_counts_df = (
        predictions_df.select("model", "true_label", entries.alias("entries"))
        .select("model", "true_label", inline(max_entry_per_label))
        .groupBy("model", "label", col("p").alias("score"))
        .agg(
            count_if(is_true).alias("positives"), count_if(~is_true).alias("negatives")
        )
    )
    negative_count = F.sum("support").over(Window.partitionBy("model")) - col("support")
    totals_at_zero_df = classes_df.select(
        "model", "label", lit(0.0), "support", negative_count
    )
    negated_counts_df = listed_counts_df.select(
        "model", "label", lit(0.0), -col("positives"), -col("negatives")
    )
    counts_df = (
        listed_counts_df.union(totals_at_zero_df)
        .union(negated_counts_df)
        .groupBy("model", "label", "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    cumulative_df = _add_cumulative_counts(
        checkpoint_to_shared_dir(counts_df), ["model", "label"]
    )
    return cumulative_df.groupBy("model", "label").agg(_area_under_roc().alias("auc"))


def classification_report(predictions_df: DataFrame) -> DataFrame:
    """Compute per-class metrics, including one-vs-rest AUC, and their macro and weighted averages per model.

    `predictions_df` has model, true_label, predicted_label and `class_probs`, an array of (label, p).
    """
    classes_df = checkpoint_to_shared_dir(
        compute_class_metrics(count_label_pairs(predictions_df))
    )
    per_class_df = checkpoint_to_shared_dir(
        classes_df.join(
            _compute_one_vs_rest_auc(predictions_df, classes_df),
            ["model", "label"],
            "left",
        )
    )

    def build_summary(kind: str, mean_fn: Callable[[str], Column]) -> Column:
        means = {metric: mean_fn(metric) for metric in CLASS_METRICS}
        return record(kind=lit(kind), label=lit(""), support=F.sum("support"), **means)

    averages = array(
        build_summary("macro", avg), build_summary("weighted", support_weighted)
    )
    return per_class_df.select(
        "model", lit("class").alias("kind"), "label", "support", *CLASS_METRICS
    ).unionByName(
        per_class_df.groupBy("model")
        .agg(averages.alias("averages"))
        .select("model", inline("averages"))
    )


def _pairwise_win_rate(left: Column, right: Column) -> Column:
    """Return the fraction of pairs in which `left` exceeds `right`, for two arrays of `AUC_QUANTILES` values."""

    def tag_with_side(values: Column, side: int) -> Column:
        return transform(values, lambda value: record(value=value, side=lit(side)))

    merged = sort_array(concat(tag_with_side(left, 0), tag_with_side(right, 1)))
    rank_sum = array_sum(
        transform(merged, lambda item, rank: (1 - item["side"]) * rank)
    )
    return (rank_sum - AUC_QUANTILES * (AUC_QUANTILES - 1) // 2) / AUC_QUANTILES**2


def estimate_auc(scores_df: DataFrame) -> DataFrame:
    """Estimate each model's ROC AUC and score quartiles from (model, score, positive) rows without sorting them.

    Evenly spaced quantiles approximate the positive and negative score distributions. Unlike
    fixed bins, they stay accurate when the scores are tightly clustered.
    """
    score = col("score")
    positive = col("positive")
    quantile_grid = complex_literal(
        [(step + 0.5) / AUC_QUANTILES for step in range(AUC_QUANTILES)], "array<double>"
    )
    quantiles_df = scores_df.groupBy("model").agg(
        count_if(positive).alias("positives"),
        count_if(~positive).alias("negatives"),
        percentile_approx(when(positive, score), quantile_grid, SKETCH_ACCURACY).alias(
            "of_positives"
        ),
        percentile_approx(when(~positive, score), quantile_grid, SKETCH_ACCURACY).alias(
            "of_negatives"
        ),
        percentile_approx(score, [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias("quartiles"),
    )
    concordant = _pairwise_win_rate(col("of_positives"), col("of_negatives"))
    discordant = _pairwise_win_rate(col("of_negatives"), col("of_positives"))
    quartiles = [
        col("quartiles")[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    ]
    return quantiles_df.select(
        "model",
        "positives",
        "negatives",
        ((1 + concordant - discordant) / 2).alias("approx_auc"),
        *quartiles,
    )
