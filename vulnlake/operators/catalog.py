"""CWE catalog operations: lookups by ID and keyword-based suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    inline,
    lower,
    size,
    sort_array,
    substring,
    transform,
    when,
)

from vulnlake.functions.arrays import coalesce_array
from vulnlake.functions.columns import evaluate_once, complex_literal, fill_null, record
from vulnlake.operators.lookups import match_in_batches, skew_safe_lookup_join

DEFAULT_SEVERITY = "MEDIUM"
ENTRIES_PER_PASS = 2000
EXCERPT_LENGTH = 200


def with_severity(findings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `severity` from the catalog, defaulting to MEDIUM for unmatched CWEs and null for rows without a CWE."""
    joined = skew_safe_lookup_join(
        findings, catalog.select("cwe_id", "severity"), ["cwe_id"], "left"
    )
    severity = when(col("cwe_id").isNotNull(), fill_null("severity", DEFAULT_SEVERITY))
    return joined.select(*findings.columns, severity.alias("severity"))


def match_keywords(
    advisories: DataFrame, catalog: DataFrame, entries_per_pass: int = ENTRIES_PER_PASS
) -> DataFrame:
    """Return one row per advisory and catalog entry where the description contains a keyword, ignoring case."""
    keywords = F.filter(
        transform(coalesce_array(col("keywords")), lambda word: lower(word)),
        lambda word: word != "",
    )
    entries = catalog.select(
        "cwe_id", sort_array(array_distinct(keywords)).alias("keywords")
    )
    texts = advisories.select(
        "doc_id", "cwes", evaluate_once(lower("description")).alias("text")
    )

    def match_batch(batch: list[Row]) -> DataFrame:
        entry_array = complex_literal(
            [entry.asDict() for entry in batch],
            "array<struct<cwe_id: string, keywords: array<string>>>",
        )
        matches = transform(
            entry_array,
            lambda entry: record(
                cwe_id=entry["cwe_id"],
                keywords_hit=F.filter(
                    entry["keywords"], lambda word: col("text").contains(word)
                ),
            ),
        )
        return texts.select(
            "*",
            inline(F.filter(matches, lambda match: size(match["keywords_hit"]) > 0)),
        ).select(
            "doc_id",
            "cwe_id",
            "keywords_hit",
            substring("text", 1, EXCERPT_LENGTH).alias("excerpt"),
            fill_null(array_contains("cwes", col("cwe_id")), False).alias("declared"),
        )

    return match_in_batches(entries, entries_per_pass, match_batch)
