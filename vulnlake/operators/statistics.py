"""Exact descriptive statistics, computed without collecting a full column on one node."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    covar_pop,
    exp,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    percentile,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from vulnlake.functions.columns import (
    alias_columns,
    complex_literal,
    create_literal_df,
    record,
)
from vulnlake.operators.counting import count_by
from vulnlake.operators.ranking import numbered, add_running_sums
from vulnlake.session import checkpoint_to_shared_dir

# Spark's exact percentile holds a group's distinct values in memory, so it is only used up to this limit.
MAX_VALUES_IN_MEMORY = 100_000
FENCE_TOLERANCE = 1e-9
MIN_DENSITY = 1e-12


def value_counts(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Count `rows` per group and distinct non-null `value`. The result is checkpointed for reuse."""
    values_df = df.select(*by, col(column).alias("value")).filter(
        col("value").isNotNull()
    )
    return checkpoint_to_shared_dir(count_by(values_df, *by, "value", name="rows"))


def _interpolated_quantile(fraction: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile, given value counts with `add_running_sums` applied."""
    position = (col("rows_total") - 1) * fraction
    lower = F.min(when(col("rows_so_far") > floor(position), col("value")))
    upper = F.min(when(col("rows_so_far") > ceil(position), col("value")))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def compute_quantiles(
    counts_df: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, float],
    max_in_memory: int = MAX_VALUES_IN_MEMORY,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group from `value_counts` output, one column per fraction."""
    if counts_df.count() <= max_in_memory:
        aggregations = {
            name: percentile("value", fraction, col("rows"))
            for name, fraction in fractions.items()
        }
    else:
        counts_df = add_running_sums(counts_df, by, "value", ["rows"])
        aggregations = {
            name: _interpolated_quantile(fraction)
            for name, fraction in fractions.items()
        }
    return counts_df.groupBy(*by).agg(*alias_columns(aggregations))


def median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column's non-null values, or None if there are none."""
    return compute_quantiles(value_counts(df, [], column), [], {"median": 0.5}).first()[
        "median"
    ]


@dataclass(frozen=True)
class ScoreCutoff:
    """The inclusive cutoff of a top-N selection: the minimum score, and the maximum key among rows tied at that score."""

    score: float
    key: int

    @classmethod
    def after(
        cls, count: int, df: DataFrame, score_column: str, key_column: str
    ) -> ScoreCutoff:
        """Find the cutoff that selects exactly `count` rows. Ties are ranked in a second pass, as there may be many."""
        cumulative_df = add_running_sums(
            value_counts(df, [], score_column), [], "value", ["rows"]
        )
        rows_above = col("rows_total") - col("rows_so_far")
        is_cutoff_score = (rows_above < count) & (rows_above + col("rows") >= count)
        ((cutoff_score, count_above),) = (
            cumulative_df.filter(is_cutoff_score).select("value", rows_above).collect()
        )
        tied_df = numbered(
            df.filter(col(score_column) == cutoff_score).select(key_column),
            [],
            [key_column],
        )
        (cutoff_row,) = tied_df.filter(col("place") == count - count_above).collect()
        return cls(cutoff_score, cutoff_row[key_column])

    def reached(self, score: Column, key: Column) -> Column:
        return (score > self.score) | ((score == self.score) & (key <= self.key))


def compute_box_plot_stats(df: DataFrame, group_column: str, column: str) -> DataFrame:
    """Compute quartiles, whiskers within 1.5 IQR, and outlier counts per group."""
    counts_df = value_counts(df, [group_column], column)
    quartiles_df = compute_quantiles(
        counts_df, [group_column], {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    value = col("value")
    fence_distance = 1.5 * (col("q3") - col("q1"))
    is_low_outlier = value < col("q1") - fence_distance - FENCE_TOLERANCE
    is_high_outlier = value > col("q3") + fence_distance + FENCE_TOLERANCE
    return (
        counts_df.join(quartiles_df, group_column)
        .groupBy(group_column)
        .agg(
            F.sum("rows").alias("scored"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            F.min(when(~is_low_outlier, value)).alias("whisker_low"),
            F.max(when(~is_high_outlier, value)).alias("whisker_high"),
            F.sum(when(is_low_outlier, col("rows")).otherwise(0)).alias("outliers_low"),
            F.sum(when(is_high_outlier, col("rows")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )


def compute_histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count `rows` in `num_bins` equal-width bins over the column's range. The last bin includes its upper edge."""
    spark = df.sparkSession
    values_df = df.select(column).dropna()
    low, high = values_df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return create_literal_df(
            spark, [], "bin int, bin_start double, bin_end double, rows bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_index = least(
        floor((num_bins * (col(column) - low)) / (high - low)), lit(num_bins - 1)
    )
    all_bins_df = spark.range(num_bins, numPartitions=1).select(
        col("id").alias("bin"), lit(0).alias("rows")
    )
    counts_df = (
        all_bins_df.union(values_df.select(bin_index, lit(1)))
        .groupBy("bin")
        .agg(F.sum("rows").alias("rows"))
    )
    return counts_df.select(
        col("bin").cast("int"),
        (low + col("bin") * (high - low) / num_bins).alias("bin_start"),
        (low + (col("bin") + 1) * (high - low) / num_bins).alias("bin_end"),
        "rows",
    )


def compute_kernel_density(df: DataFrame, column: str, num_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth, on a grid twice as wide as the column's range.

    Values are counted first, so the kernel is evaluated per distinct value rather than per row.
    """
    values_df = df.select(column).dropna()
    count, low, high, stddev = values_df.agg(
        F.count("*"), F.min(column), F.max(column), stddev_samp(column)
    ).first()
    if low == high:
        return create_literal_df(
            df.sparkSession, [], "point int, x double, density double"
        )
    value_range = high - low
    bandwidth = stddev * count**-0.2
    x = low - value_range / 2 + 2 * value_range * col("point") / (num_points - 1)
    distance = (x - col(column)) / bandwidth
    density = F.sum(col("rows") * exp(-0.5 * distance * distance)) / (
        count * bandwidth * math.sqrt(math.tau)
    )
    return (
        count_by(values_df, column, name="rows")
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy("point")
        .agg(when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"))
        .select("point", x.alias("x"), "density")
    )


def compute_correlations(features_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every column pair in one pass, using the rows where both are non-null."""
    feature_names = features_df.columns
    upper_triangle = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(feature_names)), 2)
    ]
    vectors_df = features_df.select(
        array(*(col(name).cast("double") for name in feature_names)).alias("values")
    )
    # A null placeholder row keeps every column pair in the result even if the input is empty.
    placeholder_df = create_literal_df(
        features_df.sparkSession, [{}], "values array<double>"
    )
    x = get("values", col("a"))
    y = get("values", col("b"))
    both_non_null = x.isNotNull() & y.isNotNull()
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations_df = (
        vectors_df.union(placeholder_df)
        .select(
            "values",
            inline(complex_literal(upper_triangle, "array<struct<a: int, b: int>>")),
        )
        .select(
            "a",
            "b",
            when(both_non_null, x).alias("x"),
            when(both_non_null, y).alias("y"),
        )
        .groupBy("a", "b")
        .agg(
            F.count("x").alias("pairs"),
            when(
                has_variance, when(col("a") == col("b"), 1.0).otherwise(pearson)
            ).alias("correlation"),
        )
    )
    a, b = (
        get(complex_literal(feature_names, "array<string>"), col(side)) for side in "ab"
    )
    symmetric_pairs = array_distinct(
        array(record(feature_a=a, feature_b=b), record(feature_a=b, feature_b=a))
    )
    return correlations_df.select(inline(symmetric_pairs), "pairs", "correlation")
