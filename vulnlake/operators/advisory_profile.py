"""Summary statistics for advisories, per source and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    nullif,
    posexplode,
    stddev_samp,
    trunc,
    upper,
)

from vulnlake.functions.advisory_features import SCORE_BANDS, score_band
from vulnlake.functions.columns import alias_columns, safe_divide, record, total
from vulnlake.functions.dates import parse_time, utc_date
from vulnlake.operators.counting import with_overall_group
from vulnlake.operators.ranking import top_k
from vulnlake.operators.statistics import compute_quantiles, value_counts

SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL", "UNKNOWN")
SOURCE_COLUMNS = {"cve_rows": "CVE", "nvd_rows": "NVD", "github_rows": "GitHub"}


def summary(advisories: DataFrame) -> DataFrame:
    """Compute the row count, distinct ID count, date range, score statistics and score band counts."""
    score = col("cvss_score")
    base_df = advisories.select(
        "source",
        coalesce(nullif("cve_id", lit("")), "advisory_id").alias("id"),
        parse_time(col("published")).alias("published"),
        score,
        score_band(score).alias("band"),
    )
    base_df = with_overall_group(base_df, "source")
    aggs_before_median = {
        "advisories": count("*"),
        "unique_ids": count_distinct("id"),
        "earliest": F.min("published"),
        "latest": F.max("published"),
        "scored": count(score),
        "mean_score": avg(score),
    }
    aggs_after_median = {
        "std_score": stddev_samp(score),
        "min_score": F.min(score),
        "max_score": F.max(score),
        **{band.lower(): count_if(col("band") == band) for band in SCORE_BANDS},
    }
    medians = compute_quantiles(
        value_counts(base_df, ["source"], "cvss_score"),
        ["source"],
        {"median_score": 0.5},
    )
    return (
        base_df.groupBy("source")
        .agg(*alias_columns(aggs_before_median), *alias_columns(aggs_after_median))
        .join(medians, "source", "left")
        .select("source", *aggs_before_median, "median_score", *aggs_after_median)
    )


def severity_shares(advisories: DataFrame) -> DataFrame:
    """Compute counts and percentages for the five severities, including zeros. Others count only in `source_total`."""
    severity = col("severity")
    counts = (
        with_overall_group(
            advisories.select("source", upper(severity).alias("severity")), "source"
        )
        .groupBy("source")
        .agg(
            *(count_if(severity == name).alias(name) for name in SEVERITIES),
            count("*").alias("source_total"),
        )
    )
    rated_count = total(map(col, SEVERITIES))
    shares = [
        record(
            severity=lit(name),
            place=lit(rank),
            advisories=col(name),
            percent=safe_divide(100 * col(name), rated_count),
        )
        for rank, name in enumerate(SEVERITIES, 1)
    ]
    return counts.select("source", inline(array(*shares)), "source_total")


def top_weaknesses(advisories: DataFrame, limit: int) -> DataFrame:
    """Return the most frequently mentioned CWEs, with the number of advisories that mention each.

    Counting only the first mention of a CWE in each advisory avoids a distinct count over all IDs.
    """
    is_first = array_position("cwes", col("cwe_id")) == col("index") + 1
    mentions = (
        advisories.select("source", "cwes", posexplode("cwes").alias("index", "cwe_id"))
        .filter(col("cwe_id").isNotNull())
        .select("source", "cwe_id", is_first.alias("is_first"))
    )
    counts = (
        with_overall_group(mentions, "source")
        .groupBy("source", "cwe_id")
        .agg(count("*").alias("mentions"), count_if("is_first").alias("advisories"))
    )
    ranked = top_k(counts, ["source"], [desc("mentions"), "cwe_id"], limit)
    return ranked.select("source", "cwe_id", "place", "mentions", "advisories")


def most_common_cwes(advisories: DataFrame, limit: int = 20) -> list[str]:
    """Return the most frequently mentioned CWE IDs across all rows, in descending order of frequency."""
    counts = (
        advisories.select(explode("cwes").alias("cwe_id"))
        .dropna()
        .groupBy("cwe_id")
        .count()
    )
    return [row.cwe_id for row in counts.orderBy(desc("count"), "cwe_id").take(limit)]


def monthly_counts(advisories: DataFrame) -> DataFrame:
    """Count advisories by UTC publication month, dropping rows without a valid date."""
    month = trunc(utc_date(parse_time(col("published"))), "month")
    source_aggs = {
        name: count_if(col("source") == source)
        for name, source in SOURCE_COLUMNS.items()
    }
    return (
        advisories.groupBy(month.alias("month"))
        .agg(count("*").alias("advisories"), *alias_columns(source_aggs))
        .dropna()
    )
