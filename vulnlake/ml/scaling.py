"""Standardise numeric features using their mean and population standard deviation.

MLlib's `StandardScaler` divides by the sample standard deviation instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, zip_with

from vulnlake.functions.columns import complex_literal, safe_divide
from vulnlake.sources.folders import Folder


def feature_array(features: Mapping[str, Column]) -> Column:
    """Combine the features into one array of doubles, replacing nulls with 0."""
    zero = lit(0.0)
    return array(
        *(coalesce(value.cast("double"), zero) for value in features.values())
    ).cast("array<double>")


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and standard deviations. A constant feature has deviation 0 and always scales to 0."""

    names: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(
        cls, df: DataFrame, input_col: str, feature_names: Sequence[str]
    ) -> Scaling:
        """Compute scaling statistics from a column that holds a `feature_array` of the named features."""
        summary_expr = Summarizer.metrics(
            "count", "mean", "variance", "min", "max"
        ).summary(array_to_vector(col(input_col)))
        summary = (
            df.groupBy(lit(True)).agg(summary_expr.alias("all")).select("all.*").first()
            if feature_names
            else None
        )
        if summary is None:
            return cls(
                list(feature_names),
                [0.0] * len(feature_names),
                [0.0] * len(feature_names),
            )
        population_correction = (summary["count"] - 1) / summary["count"]
        std_devs = [
            (
                math.sqrt(variance * population_correction)
                if min_value < max_value
                else 0.0
            )
            for variance, min_value, max_value in zip(
                summary["variance"], summary["min"], summary["max"]
            )
        ]
        return cls(list(feature_names), summary["mean"].toArray().tolist(), std_devs)

    def apply(self, values: Column) -> Column:
        """Standardise a `feature_array` of the features used for fitting."""
        feature_stats = [
            {"mean": mean, "deviation": std_dev}
            for mean, std_dev in zip(self.means, self.deviations)
        ]
        return zip_with(
            values,
            complex_literal(
                feature_stats, "array<struct<mean: double, deviation: double>>"
            ),
            lambda value, stats: safe_divide(value - stats["mean"], stats["deviation"]),
        )

    def save(self, folder: Folder) -> None:
        folder.write_document("scaling.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Scaling:
        return cls(**folder.read_document("scaling.json"))
