"""Rule-based classification of web code windows as noise, boilerplate or clearly vulnerable."""

from __future__ import annotations

from pyspark.sql import Column

from vulnlake.functions.columns import case_when, map_value, fill_null
from vulnlake.functions.patterns import SearchableText, matches
from vulnlake.functions.text import has_content

KEEP = "keep"
UNDECIDED = "undecided"

# Broad patterns for four vulnerability types, matched case-insensitively.
BROAD_SQL_PATTERNS = (
    r"(select|insert|update|delete|drop)\s++.*\+\s*\w",
    r"""=\s*["'][^"']*["'].*\+""",
    r"""executeQuery\s*\(["'][^"']*\+""",
    r"createStatement\(\).*executeQuery",
    r"query.*=.*\+.*(getParameter|request\.)",
)
BROAD_COMMAND_PATTERNS = (
    r"(exec|system)\s*\([^)]*\+",
    r"(ProcessBuilder|subprocess\.call|os\.system).*\+",
)
BROAD_PATH_PATTERNS = (
    r"(File|Path).*\+.*request",
    r"readFile.*\+.*getParameter",
    r"\.\.",
)
BROAD_CREDENTIAL_PATTERNS = (
    r"""password\s*=\s*["'][^"']{8,}["']""",
    r"""api[_-]?key\s*=\s*["'][a-z0-9]{20,}["']""",
    r"""secret\s*=\s*["'][a-z0-9]{16,}["']""",
    r"""token\s*=\s*["'][a-z0-9]{32,}["']""",
    r"AWS_SECRET_ACCESS_KEY",
)
# Strict injection patterns. SQL patterns are case-insensitive; command patterns are case-sensitive.
STRICT_SQL_PATTERNS = (
    r"(select|insert|update|delete|drop)\s++.*\+\s*\w",
    r"""=\s*["'].*["'].*\+""",
    r"""executeQuery\(["'].*\+""",
    r"createStatement\(\).*executeQuery\(",
)
STRICT_COMMAND_PATTERNS = (r"ProcessBuilder.*\+", r"""exec\(["'].*\+""")
# XSS sinks: calls that write unescaped text into a page.
XSS_SINK_PATTERNS = (
    r"innerHTML\s*=",
    r"document\.write\s*\(",
    r"eval\s*\([^)]*request",
    r"\.html\s*\([^)]*request",
    r"dangerouslySetInnerHTML",
)
# Framework boilerplate.
CONFIGURATION_PATTERN = r"@Configuration|@Bean\s+public|@EnableJpaRepositories|@ComponentScan|@SpringBootApplication"
ENTITY_PATTERN = r"@Entity|@Table|@Id\s+@GeneratedValue|@Data\s+@Builder"
TEMPLATE_VALUE_PATTERN = r"model\.addAttribute"
GETTER_PATTERN = r"public\s+\w+\s+get\w+\(\)\s*\{\s*return\s+\w+;\s*\}"
TRIVIAL_LINE_PATTERN = rf'(^|\n)\s*({GETTER_PATTERN}|return\s+"[\w-]+";|\}})\s*(\n|$)'

# CWE ID and confidence score for each rule verdict.
VERDICT_CWES = {
    "sql": "CWE-89",
    "command": "CWE-78",
    "path": "CWE-22",
    "credentials": "CWE-798",
}
VERDICT_CONFIDENCE = {"sql": 0.95, "command": 0.95, "path": 0.9, "credentials": 0.85}


def has_only_closing_braces(text: Column) -> Column:
    """Return whether the text contains only whitespace and `}`."""
    return ~text.rlike(r"[^\s}]")


def noise_reason(code: SearchableText) -> Column:
    """Return the reason to exclude a window from scanning, or 'keep' if there is none."""
    has_statement_line = code.text.rlike(r"(?dm)^[^\S\n]*+(?!//|#|/\*|\*)\S")
    has_logic = code.exact(r"(if|for|while|switch)\s*\(") | code.has(
        "query|execute|select|insert"
    )
    rules = [
        (~has_content(code.text, 15), "short"),
        (has_only_closing_braces(code.text), "braces"),
        (code.exact(r"^\s*(import|package)\s+\S"), "imports"),
        (~has_statement_line, "comments"),
        (code.exact("@Configuration|@Bean|@EnableJpa") & ~has_logic, "config"),
    ]
    return case_when(rules, KEEP)


def balanced_verdict(code: SearchableText) -> Column:
    """Classify a window as 'noise', otherwise by the first matching broad rule, defaulting to 'undecided'."""
    rules = [
        (noise_reason(code) != KEEP, "noise"),
        (code.has(*BROAD_SQL_PATTERNS), "sql"),
        (code.has(*BROAD_COMMAND_PATTERNS), "command"),
        (code.has(*BROAD_PATH_PATTERNS), "path"),
        (
            code.has(*BROAD_CREDENTIAL_PATTERNS) & ~code.has("// example|# example"),
            "credentials",
        ),
    ]
    return case_when(rules, UNDECIDED)


def context_verdict(code: SearchableText) -> Column:
    """Classify a window by boilerplate type, otherwise by the first matching strict rule, defaulting to 'undecided'."""
    rules = [
        (~has_content(code.text, 10), "short"),
        (has_only_closing_braces(code.text), "braces"),
        (code.exact(CONFIGURATION_PATTERN), "config"),
        (code.exact(ENTITY_PATTERN), "entity"),
        (
            code.exact(TEMPLATE_VALUE_PATTERN) & ~code.has(r"innerhtml|eval\(|exec\("),
            "template",
        ),
        (code.exact(TRIVIAL_LINE_PATTERN), "simple"),
        (code.has(*STRICT_SQL_PATTERNS), "sql"),
        (code.exact(*STRICT_COMMAND_PATTERNS), "command"),
    ]
    return case_when(rules, UNDECIDED)


def verdict_cwe(verdict: Column) -> Column:
    """Return the CWE ID for a rule verdict, or null for any other verdict."""
    return map_value(verdict, VERDICT_CWES)


def verdict_confidence(verdict: Column) -> Column:
    """Return the confidence score for a rule verdict, or null for any other verdict."""
    return map_value(verdict, VERDICT_CONFIDENCE)


def is_xss_without_sink(
    code: SearchableText, cwe_id: Column, cwe_confidence: Column
) -> Column:
    """Return whether a model predicts XSS with low confidence for code that has no XSS sink."""
    return (cwe_id == "CWE-79") & (cwe_confidence < 0.8) & ~code.has(*XSS_SINK_PATTERNS)


def is_xss_in_boilerplate(
    code: Column, cwe_id: Column, cwe_confidence: Column
) -> Column:
    """Return whether a model predicts XSS for a plain getter, or with low confidence for a template-escaped value."""
    is_escaped = (
        (cwe_confidence < 0.6)
        & matches(code, TEMPLATE_VALUE_PATTERN)
        & ~matches(code, "innerHTML|eval")
    )
    return fill_null(
        (cwe_id == "CWE-79")
        & (matches(code, rf"^\s*{GETTER_PATTERN}\s*(\n|$)") | is_escaped),
        False,
    )
