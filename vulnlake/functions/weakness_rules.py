"""Rule-based weakness (CWE) classification for whole code chunks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_contains, get, lit, size, transform, when

from vulnlake.functions.arrays import matching_names
from vulnlake.functions.code_features import risk_conditions
from vulnlake.functions.columns import any_of, case_when, let, map_value
from vulnlake.functions.patterns import SearchableText, matches
from vulnlake.functions.taxonomy import SAFE, UNKNOWN_CWE
from vulnlake.functions.text import occurrences, coalesce_text, split_lines

# Language-agnostic patterns for seven web weaknesses, matched case-insensitively.
WEB_WEAKNESS_PATTERNS = {
    "CWE-89": (
        r"(select|insert|update|delete).*\+.*\w",
        r"(execute|create)Query\([^)]*\+",
        r'execute\([^)]*".*select',
        r"Statement.*execute",
        r"createNativeQuery",
    ),
    "CWE-78": (
        r"Runtime\.getRuntime\(\)\.exec",
        r"ProcessBuilder.*start",
        r"(exec|system)\([^)]*\+",
        r"subprocess\.(call|run|Popen)",
        r"os\.system",
    ),
    "CWE-79": (
        r"innerHTML\s*=",
        r"document\.write\(",
        r"eval\(",
        r"<script.*\+",
        r"response\.getWriter\(\)\.write.*\+",
    ),
    "CWE-22": (r"(File|Path|FileInputStream|FileReader|Paths\.get|open)\([^)]*\+",),
    "CWE-798": (
        r"""password\s*=\s*["'][^"']{6,}["']""",
        r"""(api[_-]?key|secret)\s*=\s*["'][^"']+["']""",
        r"""token\s*=\s*["'][^"']{10,}["']""",
    ),
    "CWE-502": (
        r"ObjectInputStream.*readObject",
        r"pickle\.load",
        r"yaml\.load\(",
        r"unserialize\(",
    ),
    "CWE-611": (r"DocumentBuilderFactory|SAXParserFactory|XMLInputFactory",),
}

UNKNOWN_FLAW_TYPE = "Potential Vulnerability"
# CWE ID for each flaw type.
FLAW_CWES = {
    "SQL Injection": "CWE-89",
    "Command/Code Injection": "CWE-78",
    "Command Injection": "CWE-78",
    "OS Command Injection": "CWE-78",
    "Insecure Deserialization": "CWE-502",
    "Hard-coded Secrets": "CWE-798",
    "Weak Cryptography": "CWE-327",
    "Path Traversal": "CWE-22",
    "Cross-Site Scripting (XSS)": "CWE-79",
}


def web_weakness_conditions(code: SearchableText) -> dict[str, Column]:
    """Return a condition per web CWE that is true if the code matches one of its patterns and shows no mitigation."""
    mitigations = {
        "CWE-89": code.has("preparedstatement"),
        "CWE-79": code.has("htmlescape|sanitize"),
        "CWE-22": code.has("sanitize|validate"),
        "CWE-798": code.has("example|test"),
        "CWE-611": code.exact("setFeature"),
    }
    return {
        cwe_id: (
            code.has(*patterns) & ~mitigations[cwe_id]
            if cwe_id in mitigations
            else code.has(*patterns)
        )
        for cwe_id, patterns in sorted(WEB_WEAKNESS_PATTERNS.items())
    }


def web_weaknesses(code: SearchableText) -> Column:
    """Return the CWE IDs of unmitigated web weaknesses in the code, sorted lexicographically."""
    return matching_names(web_weakness_conditions(code))


def _has_unchecked_dereference(code: SearchableText) -> Column:
    """Check whether any line after the first uses `->` without a guard in the three preceding lines."""

    def is_unchecked(lines: Column, line: Column, index: Column) -> Column:
        has_guard = any_of(
            matches(coalesce_text(get(lines, index - offset)), "if|null|==|!=")
            for offset in (1, 2, 3)
        )
        return (index > 0) & line.contains("->") & ~has_guard

    return code.text.contains("->") & let(
        split_lines(code.folded),
        lambda lines: array_contains(
            transform(lines, lambda line, index: is_unchecked(lines, line, index)), True
        ),
    )


def c_weakness_conditions(code: SearchableText) -> dict[str, Column]:
    """Return a condition per C memory-safety or input-handling CWE that is true if the code shows it unmitigated."""
    return {
        "CWE-787": code.has(r"strcpy\(|strcat\(|gets\(|sprintf\(")
        & ~code.has("strncpy|strncat|fgets|snprintf"),
        "CWE-416": occurrences(code.folded, "free(") >= 2,
        "CWE-190": code.has(r"malloc\s*\([^)]*[+*]"),
        "CWE-476": _has_unchecked_dereference(code),
        "CWE-78": code.has(r"system\(|popen\(|execv"),
        "CWE-134": code.exact(r'printf\s*\([^"]*%[^"]*\)')
        & ~code.exact(r'printf\s*\(\s*"'),
        "CWE-20": code.has(r"scanf\(|gets\(")
        & ~code.has("strlen|sizeof|validate|bounds"),
    }


def c_weaknesses(code: SearchableText) -> Column:
    """Return the likely CWE IDs for C code, or an array containing only CWE-Unknown if no rule matches."""
    return let(
        matching_names(c_weakness_conditions(code)),
        lambda cwe_ids: when(size(cwe_ids) > 0, cwe_ids).otherwise(
            array(lit(UNKNOWN_CWE))
        ),
    )


def classify_java_weakness(code: SearchableText) -> Column:
    """Return the CWE ID of the first rule that matches a Java file, or SAFE if none does."""
    has_concatenated_query = code.has(r"(select|insert|update|delete).*\+.*search")
    rules = [
        (
            has_concatenated_query
            | (code.has("createstatement") & code.has("executequery")),
            "CWE-89",
        ),
        (code.has(r"runtime\.getruntime\(\)\.exec.*\+"), "CWE-78"),
        (code.has(r"(file|path).*\+.*request"), "CWE-22"),
        (code.has("innerhtml") | (code.has(r"eval\(") & code.has("request")), "CWE-79"),
        (code.has(r"""password\s*=\s*["'][a-z0-9]{8,}["']"""), "CWE-798"),
        (code.has("readobject|unserialize"), "CWE-502"),
    ]
    return case_when(rules, SAFE)


def classify_flaw(code: SearchableText) -> Column:
    """Return the most likely flaw type, with injection flaws taking precedence."""
    risk_flags = risk_conditions(code)
    rules = [
        (
            risk_flags["has_sql_keywords"] & risk_flags["has_string_concat"],
            "SQL Injection",
        ),
        (risk_flags["has_exec_eval"], "Command/Code Injection"),
        (risk_flags["has_system_call"], "Command Injection"),
        (risk_flags["has_pickle"], "Insecure Deserialization"),
        (
            risk_flags["has_password"] & risk_flags["has_hardcoded_string"],
            "Hard-coded Secrets",
        ),
        (code.has("md5|sha1"), "Weak Cryptography"),
        (risk_flags["has_path_traversal"], "Path Traversal"),
        (code.has("xss|innerhtml"), "Cross-Site Scripting (XSS)"),
    ]
    return case_when(rules, UNKNOWN_FLAW_TYPE)


def classify_server_flaw(code: SearchableText) -> Column:
    """Like `classify_flaw`, but without XSS and with a stricter path traversal rule that takes precedence over secrets."""
    risk_flags = risk_conditions(code)
    rules = [
        (
            risk_flags["has_sql_keywords"] & risk_flags["has_string_concat"],
            "SQL Injection",
        ),
        (risk_flags["has_exec_eval"], "Command/Code Injection"),
        (risk_flags["has_system_call"], "OS Command Injection"),
        (risk_flags["has_pickle"], "Insecure Deserialization"),
        (code.has(r"\.\./|\.\.\\"), "Path Traversal"),
        (
            risk_flags["has_password"] & risk_flags["has_hardcoded_string"],
            "Hard-coded Secrets",
        ),
        (code.has("md5|sha1"), "Weak Cryptography"),
    ]
    return case_when(rules, UNKNOWN_FLAW_TYPE)


def flaw_type_to_cwe(flaw_type: Column) -> Column:
    """Map a flaw type to its CWE ID, defaulting to CWE-Unknown."""
    return map_value(flaw_type, FLAW_CWES, UNKNOWN_CWE)
