"""Per-advisory features, defined as named expressions over the advisory store's columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    month,
    quarter,
    size,
    weekday,
    when,
    year,
)

from vulnlake.functions.arrays import coalesce_array
from vulnlake.functions.columns import complex_literal, case_when, to_flag, map_value
from vulnlake.functions.dates import RECENT_DAYS, age_in_days, parse_time, utc_date
from vulnlake.functions.text import coalesce_text, count_terms_present, word_count

# Security topics; each produces one binary feature.
TOPIC_KEYWORDS = (
    "injection",
    "xss",
    "csrf",
    "buffer overflow",
    "sql injection",
    "authentication",
    "authorization",
    "encryption",
    "vulnerability",
    "exploit",
    "remote code execution",
    "privilege escalation",
    "denial of service",
    "memory",
    "overflow",
    "leak",
)
# Words that signal urgency.
URGENCY_WORDS = ("critical", "severe", "dangerous", "actively exploited", "zero-day")
# The ten CWEs considered most dangerous.
DANGEROUS_CWES = (
    "CWE-79",
    "CWE-89",
    "CWE-20",
    "CWE-78",
    "CWE-22",
    "CWE-352",
    "CWE-434",
    "CWE-798",
    "CWE-94",
    "CWE-287",
)
# CVSS categories as (exclusive lower bound, inclusive upper bound); a score of 0 has no category.
SCORE_BANDS = {
    "Low": (0.0, 3.9),
    "Medium": (3.9, 6.9),
    "High": (6.9, 8.9),
    "Critical": (8.9, 10.0),
}
SEVERITY_CODES = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}
HIGH_SCORE_THRESHOLD = 7.0
CRITICAL_SCORE_THRESHOLD = 9.0


def advisory_text() -> Column:
    """Return the description, with the summary appended for GitHub advisories."""
    description = coalesce_text("description")
    with_summary = concat(description, lit(" "), coalesce_text("summary"))
    return when(col("source") == "GitHub", with_summary).otherwise(description)


def text_features() -> dict[str, Column]:
    """Return the text length, word count, one flag per security topic and an urgency score."""
    text = advisory_text()
    lower_text = F.lower(text)
    return {
        "desc_length": length(text),
        "desc_word_count": word_count(text),
        **{
            f"has_{keyword.replace(' ', '_')}": to_flag(lower_text.contains(keyword))
            for keyword in TOPIC_KEYWORDS
        },
        "urgency_score": count_terms_present(lower_text, URGENCY_WORDS),
    }


def date_features(as_of: str) -> dict[str, Column]:
    """Return the UTC publication date parts (Monday is day 0) and the advisory's age at `as_of`."""
    published = parse_time(col("published"))
    publish_date = utc_date(published)
    age_days = age_in_days(published, as_of)
    return {
        "publish_year": year(publish_date),
        "publish_month": month(publish_date),
        "publish_quarter": quarter(publish_date),
        "publish_day_of_week": weekday(publish_date),
        "days_since_publication": age_days,
        "is_recent": to_flag(age_days <= RECENT_DAYS),
    }


def score_band(score: Column) -> Column:
    """Return the CVSS category of a score, or null for 0, which marks an unscored advisory."""
    return case_when(
        ((score > lower) & (score <= upper), band)
        for band, (lower, upper) in SCORE_BANDS.items()
    )


def severity_features() -> dict[str, Column]:
    """Encode severity as an ordinal from 0 (unknown) to 4 and as a risk level from 0 to 3."""
    severity_code = map_value(col("severity"), SEVERITY_CODES, 0)
    return {
        "severity_encoded": severity_code,
        "risk_level": greatest(severity_code - 1, lit(0)),
    }


def risk_features(median_score: float | None) -> dict[str, Column]:
    """Return score and severity features and the high-risk label, imputing missing scores with `median_score`."""
    score = coalesce("cvss_score", lit(median_score).cast("double"))
    severity = severity_features()
    return {
        "cvss_score": score,
        "cvss_squared": score * score,
        "cvss_category": score_band(score),
        "is_high_cvss": to_flag(score >= HIGH_SCORE_THRESHOLD),
        "is_critical_cvss": to_flag(score >= CRITICAL_SCORE_THRESHOLD),
        **severity,
        "is_vulnerable": to_flag(
            (severity["severity_encoded"] >= SEVERITY_CODES["HIGH"])
            | (score >= HIGH_SCORE_THRESHOLD)
        ),
    }


def weakness_features() -> dict[str, Column]:
    """Return the advisory's CWE count and flags for whether it lists any CWE or a dangerous one."""
    cwe_count = size(array_compact(coalesce_array("cwes")))
    return {
        "cwe_count": cwe_count,
        "has_cwe": to_flag(cwe_count > 0),
        "has_dangerous_cwe": to_flag(
            arrays_overlap("cwes", complex_literal(DANGEROUS_CWES, "array<string>"))
        ),
    }


def weakness_flags(cwe_ids: Sequence[str]) -> dict[str, Column]:
    """Multi-hot encode the advisory's CWEs, with one flag per entry in `cwe_ids`."""
    return {
        f"cwe:{cwe_id}": to_flag(array_contains("cwes", cwe_id)) for cwe_id in cwe_ids
    }
