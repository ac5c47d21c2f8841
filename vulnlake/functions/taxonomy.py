"""CWE IDs and severity levels shared by advisories, samples and findings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when

from vulnlake.functions.arrays import find_first
from vulnlake.functions.columns import map_value

SAFE = "SAFE"
UNKNOWN_CWE = "CWE-Unknown"
UNKNOWN_LEVEL = "UNKNOWN"
SEVERITY_LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
DEFAULT_REMEDIATION = "Review code and apply security best practices"


def is_cwe(value: Column) -> Column:
    """Check whether a value is a CWE ID rather than a placeholder such as NVD-CWE-noinfo."""
    return value.startswith("CWE-")


def primary_cwe(cwes: Column) -> Column:
    """Return the first CWE ID in the array, or null if there is none."""
    return find_first(cwes, is_cwe)


def extract_cwe_id(text: Column, number_pattern: str) -> Column:
    """Build a CWE ID from the pattern's first capture group, or return CWE-Unknown if there is no match."""
    cwe_number = regexp_extract(text, number_pattern, 1)
    return when(cwe_number != "", concat(lit("CWE-"), cwe_number)).otherwise(
        UNKNOWN_CWE
    )


def severity_sort_key(severity: Column) -> Column:
    """Return a sort key that orders CRITICAL first and unknown severities last."""
    return map_value(
        severity,
        {name: rank for rank, name in enumerate(SEVERITY_LEVELS)},
        len(SEVERITY_LEVELS),
    )
