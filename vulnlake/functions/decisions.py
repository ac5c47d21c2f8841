"""Column expressions that map model scores to predictions, severities and CWE labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, lit, transform, when

from vulnlake.functions.arrays import coalesce_array
from vulnlake.functions.columns import (
    grade_by_thresholds,
    map_value,
    nan_to_null,
    record,
)
from vulnlake.functions.taxonomy import UNKNOWN_CWE

FINDING_THRESHOLD = 0.7
BY_RULE, BY_MODEL = "Pattern-based", "ML-based"

# Severity by CWE ID, for scanners that do not use the catalog. Unlisted CWEs default to LOW.
CWE_SEVERITIES = {
    "CWE-89": "CRITICAL",
    "CWE-78": "CRITICAL",
    "CWE-94": "CRITICAL",
    "CWE-502": "CRITICAL",
    "CWE-79": "HIGH",
    "CWE-22": "HIGH",
    "CWE-798": "HIGH",
    "CWE-611": "HIGH",
    "CWE-327": "MEDIUM",
    "CWE-352": "MEDIUM",
}
# Common names for the CWEs above.
CWE_NAMES = {
    "CWE-89": "SQL Injection",
    "CWE-78": "OS Command Injection",
    "CWE-94": "Code Injection",
    "CWE-502": "Deserialization of Untrusted Data",
    "CWE-79": "Cross-site Scripting",
    "CWE-22": "Path Traversal",
    "CWE-798": "Use of Hard-coded Credentials",
    "CWE-611": "XML External Entity Reference",
    "CWE-327": "Broken or Risky Cryptographic Algorithm",
    "CWE-352": "Cross-Site Request Forgery",
}
# Severity by the advisory model's predicted class. Unlisted classes default to LOW.
TEXT_CLASS_SEVERITIES = {3: "CRITICAL", 2: "HIGH", 1: "MEDIUM"}


def chunk_risk_level(
    probability: Column, threshold: float = FINDING_THRESHOLD
) -> Column:
    """Return the risk level of a chunk, or null if the probability is below the threshold."""
    return when(
        probability >= threshold,
        grade_by_thresholds(probability, {"CRITICAL": 0.9, "HIGH": 0.8}, "MEDIUM"),
    )


def file_risk_level(
    probability: Column, threshold: float = FINDING_THRESHOLD
) -> Column:
    """Return the risk level of a file, or null below the threshold. Uses stricter cutoffs than for chunks."""
    return when(
        probability >= threshold,
        grade_by_thresholds(probability, {"CRITICAL": 0.95, "HIGH": 0.85}, "MEDIUM"),
    )


def fuse_model_scores(
    p_code: Column, p_text: Column, text_class: Column
) -> dict[str, Column]:
    """Combine both models' scores, giving the advisory model less weight as the code model's score rises."""
    p_text = coalesce(p_text, lit(0.0))
    fused_score = (
        when(p_code >= 0.85, p_code)
        .when(p_code >= FINDING_THRESHOLD, p_code * 0.9 + p_text * 0.1)
        .otherwise(p_code * 0.7 + p_text * 0.3)
    )
    return {
        "fused": fused_score,
        "is_vulnerable": fused_score >= FINDING_THRESHOLD,
        "severity": coalesce(
            chunk_risk_level(p_code),
            map_value(text_class, TEXT_CLASS_SEVERITIES, "LOW"),
        ),
        "models_agree": F.abs(p_code - p_text) < 0.3,
    }


def drop_null_entries(class_probs: Column) -> Column:
    """Drop (label, p) entries with a null label or a null or NaN probability."""
    return F.filter(
        coalesce_array(class_probs),
        lambda entry: entry["label"].isNotNull() & nan_to_null(entry["p"]).isNotNull(),
    )


def argmax_entry(entries: Column) -> Column:
    """Return the (label, p) entry with the highest p, or null for an empty array. Ties go to the smallest label."""
    keyed_entries = transform(
        entries, lambda entry: record(order=-entry["p"], entry=entry)
    )
    return array_min(keyed_entries)["entry"]


def assign_weakness(
    probability: Column, cwe_id: Column, cwe_confidence: Column, lenient: bool
) -> tuple[Column, Column]:
    """Return a finding's CWE ID and confidence, using CWE-Unknown if the classifier's confidence is too low.

    Strict mode requires a confidence above 0.5. Lenient mode requires a confidence above 0.4 and,
    when that is met, averages the classifier's confidence with the detector's probability.
    """
    is_confident = cwe_confidence > (0.4 if lenient else 0.5)
    avg_confidence = when(is_confident, (probability + cwe_confidence) / 2).otherwise(
        probability
    )
    return when(is_confident, cwe_id).otherwise(UNKNOWN_CWE), (
        avg_confidence if lenient else probability
    )


def weakness_severity(cwe_id: Column) -> Column:
    """Look up the built-in severity for a CWE ID, defaulting to LOW."""
    return map_value(cwe_id, CWE_SEVERITIES, "LOW")


def weakness_name(cwe_id: Column) -> Column:
    """Look up the built-in name for a CWE ID, falling back to the ID itself."""
    return coalesce(map_value(cwe_id, CWE_NAMES), cwe_id)
