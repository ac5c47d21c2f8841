"""Count aggregations for the summaries that jobs write alongside their results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit

from vulnlake.functions.columns import create_literal_df

OVERALL_GROUP = "ALL"


def count_by(
    df: DataFrame, *group_cols: str | Column, name: str = "findings"
) -> DataFrame:
    """Count rows grouped by `group_cols`."""
    return df.groupBy(*group_cols).agg(count("*").alias(name))


def count_with_zeros(
    df: DataFrame,
    group_col: str,
    required_values: Sequence[str],
    name: str = "findings",
) -> DataFrame:
    """Count rows per value of a string column, reporting zero for any `required_values` that do not occur."""
    zero_rows = [{group_col: value, name: 0} for value in required_values]
    ones_df = df.select(group_col, lit(1).alias(name))
    padded_df = ones_df.union(
        create_literal_df(df.sparkSession, zero_rows, f"{group_col} string, {name} int")
    )
    return padded_df.groupBy(group_col).agg(F.sum(name).alias(name))


def with_overall_group(df: DataFrame, group_col: str) -> DataFrame:
    """Duplicate each row under the 'ALL' group so that one aggregation yields per-group and overall results."""
    return df.withColumn(group_col, explode(array(group_col, lit(OVERALL_GROUP))))
