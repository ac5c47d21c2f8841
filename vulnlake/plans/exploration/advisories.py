"""Data profiling and distribution statistics for the advisory store.

All of these jobs read `advisory_store`. An advisory reported by several sources is counted once per
source, and the source 'ALL' is the aggregate over the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    sort_array,
    struct,
)

from vulnlake.errors import InputError
from vulnlake.operators import advisory_profile, statistics
from vulnlake.operators.counting import with_overall_group
from vulnlake.session import run_concurrently
from vulnlake.sources.folders import Folder
from vulnlake.sources.workspace import Workspace

SCORE_BINS = 30
MAX_LISTED_CWES = 20
MAX_SUMMARY_CWES = 10


def load_non_empty_store(workspace: Workspace) -> DataFrame:
    """Load the advisory store, raising `InputError` if it is empty."""
    store = workspace.table("advisory_store")
    if store.isEmpty():
        raise InputError(
            f"The advisory store in {workspace.data.path} is empty; collect advisories first."
        )
    return store


def _load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("advisory_store")


def _score_histogram(store: DataFrame, bins: int) -> DataFrame:
    return statistics.compute_histogram(store, "cvss_score", bins).withColumnRenamed(
        "rows", "advisories"
    )


def _collect_ranked_map(
    ranked_df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Aggregate each source's ranked rows into a map ordered by `place`. Assumes few rows per source."""
    entries = sort_array(
        collect_list(struct("place", struct(key_col, value_col).alias("entry")))
    )
    return ranked_df.groupBy("source").agg(
        map_from_entries(entries["entry"]).alias(output_col)
    )


def explore(workspace: Workspace, folder: Folder) -> DataFrame:
    """Write the profile, four distribution tables and the JSON summary to `folder`, and return the profile."""
    store = load_non_empty_store(workspace)
    profile, severities, cwes, *_ = run_concurrently(
        workspace.spark,
        lambda: folder.write_table("profile", advisory_profile.summary(store)),
        lambda: folder.write_table(
            "severities", advisory_profile.severity_shares(store)
        ),
        lambda: folder.write_table(
            "cwes", advisory_profile.top_weaknesses(store, MAX_LISTED_CWES)
        ),
        lambda: folder.write_table("scores", _score_histogram(store, SCORE_BINS)),
        lambda: folder.write_table("months", advisory_profile.monthly_counts(store)),
    )
    severity_counts = _collect_ranked_map(
        severities, "severity", "advisories", "severity_counts"
    )
    top_cwe_counts = _collect_ranked_map(
        cwes.filter(col("place") <= MAX_SUMMARY_CWES), "cwe_id", "mentions", "top_cwes"
    )
    folder.write_reports(
        summary=profile.join(severity_counts, "source").join(
            top_cwe_counts, "source", "left"
        )
    )
    return profile


def advisory_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the advisories of each source, for exploratory analysis before model training.

    Raises `InputError` if the store is empty.

    Output: `summary` as JSON; the tables `profile`, `severities`, `scores`, `months` and `cwes` for charts.
    Result: one row per source, with its row count, distinct ids, date range, score statistics and CVSS categories.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with workspace.publish("advisory_exploration") as folder:
        return explore(workspace, folder)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each source's advisories at each of the five severity levels.

    Severities are upper-cased before comparison. Unrecognised values are counted only in `source_total`.

    Result: five rows per source, from LOW to CRITICAL and then UNKNOWN, including zero counts.
    """
    return advisory_profile.severity_shares(_load_store(spark, data_dir))


def top_cwes(
    spark: SparkSession, data_dir: str, *, limit: int = MAX_LISTED_CWES
) -> DataFrame:
    """Rank the most frequent CWEs for each source.

    Result: up to `limit` rows per source, with the CWE's total `mentions` and the number of `advisories` listing it.
    """
    return advisory_profile.top_weaknesses(_load_store(spark, data_dir), limit)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the advisories published in each calendar month, overall and per source.

    Result: one row per UTC month with at least one advisory; advisories without a valid date are excluded.
    """
    return advisory_profile.monthly_counts(_load_store(spark, data_dir))


def cvss_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = SCORE_BINS
) -> DataFrame:
    """Compute a histogram of CVSS scores with equal-width bins between the minimum and maximum score.

    Result: one row per bin, including empty bins; no rows if no advisory has a score.
    """
    return _score_histogram(_load_store(spark, data_dir), bins)


def cvss_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each source's CVSS scores.

    Result: one row per source with scores: quartiles, whiskers, and the number of outliers on either side.
    """
    scores = _load_store(spark, data_dir).select("source", "cvss_score")
    return statistics.compute_box_plot_stats(
        with_overall_group(scores, "source"), "source", "cvss_score"
    )


def cvss_density(
    spark: SparkSession, data_dir: str, *, points: int = 1000
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the CVSS scores.

    Result: one row per point of an evenly spaced grid; no rows if there are fewer than two distinct scores.
    """
    return statistics.compute_kernel_density(
        _load_store(spark, data_dir), "cvss_score", points
    )
