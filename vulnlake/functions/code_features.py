"""Lexical features of source code: four feature sets plus file-level flags.

Each feature set maps a text to named column expressions. Terms are matched as substrings, including inside
longer words, comments and string literals, so the features work on code fragments in any language.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnlake.functions.columns import to_flag, total
from vulnlake.functions.patterns import SearchableText
from vulnlake.functions.term_counts import count_term_groups
from vulnlake.functions.text import line_count, occurrences, word_count

# Syntax tokens whose occurrences are summed per feature (case-sensitive).
SYNTAX_TOKENS = {
    "parens": ["("],
    "dots": ["."],
    "pluses": ["+"],
    "interpolations": ['f"', "f'", "`"],
    "quotes": ['"', "'"],
    "regexes": ["re.", "regex", "/^"],
    "line_comments": ["//", "#"],
    "block_comments": ["/*", '"""'],
}
# Keywords whose occurrences are summed per feature (case-insensitive).
KEYWORD_GROUPS = {
    "control": "if else for while switch case try catch finally",
    "sql_words": "select insert update delete drop create alter where from",
    "exec_words": "exec eval system popen subprocess runtime processbuilder shell",
    "file_words": "open file read write path sendfile readfile",
    "weak_crypto": "md5 sha1 des rc4",
    "strong_crypto": "sha256 sha512 bcrypt argon2 aes256",
    "sanitizers": "escape sanitize validate filter whitelist prepare parameterized",
    "inputs": "request input argv query params form body cookie header",
    "sinks": "innerhtml eval exec system query execute",
    "type_words": "int str bool float string number boolean",
    "tries": "try",
    "catches": "except catch",
    "env_reads": "getenv process.env os.environ system.getenv",
    "deserializers": "pickle unserialize deserialize readobject loads",
    "xml_words": "xml etree documentbuilder saxparser",
    "markers": "@csrf @authorize @authenticate @secure @validated",
}
# Hardcoded credentials: a string literal assigned to a credential variable.
CREDENTIAL_PATTERNS = (
    r"""password\s*=\s*["']""",
    r"""api[_-]?key\s*=\s*["']""",
    r"""secret\s*=\s*["']""",
    r"""token\s*=\s*["'][a-z0-9]""",
)

# Risky calls and keywords (case-insensitive).
RISK_FLAG_PATTERNS = {
    "has_sql_keywords": r"select|insert|update|delete|drop",
    "has_exec_eval": r"\bexec\b|\beval\b",
    "has_system_call": r"system\(|popen\(|shell=true",
    "has_file_ops": r"open\(|read\(|write\(",
    "has_network": r"socket\(|request\.|urllib",
    "has_crypto": r"md5|sha1|hashlib|crypto",
    "has_pickle": r"pickle|yaml\.load|unserialize",
    "has_password": r"password|passwd|pwd|secret|key",
}
# String and path construction patterns (case-sensitive).
STRING_FLAG_PATTERNS = {
    "has_string_concat": r"""\+\s*["']|["']\s*\+""",
    "has_f_string": r"""f["']""",
    "has_format": r"\.format\(|%\s*\(",
    "has_hardcoded_string": r"""=\s*["'][^"']{8,}["']""",
    "has_path_traversal": r"\.\.|/etc/|/var/",
}

# Terms by topic; each feature counts the distinct terms present (case-insensitive).
TOPIC_TERMS = {
    "sql_terms": "select insert update delete drop union exec execute",
    "exec_terms": "eval exec system shell runtime subprocess popen",
    "file_terms": "open read write file include require load",
    "crypto_terms": "md5 sha1 des rc4",
    "web_terms": "request post get cookie session",
    "secret_terms": "password secret key token api_key credential",
    "danger_terms": "eval exec system sql query select insert update delete password secret md5 sha1 pickle",
}
# Substrings typical of injection-prone code (case-sensitive).
INJECTION_FRAGMENTS = (
    "${",
    "%s",
    "%d",
    "#{",
    "../",
    "..\\",
    "<script",
    "innerHTML",
    "document.",
    "pickle.loads",
    "unserialize",
    "eval(",
)
# Punctuation and declarations whose occurrences are summed per feature (case-sensitive).
STRUCTURE_TOKENS = {
    "pluses": ["+"],
    "double_quotes": ['"'],
    "single_quotes": ["'"],
    "parens": ["("],
    "brackets": ["["],
    "braces": ["{"],
    "definitions": ["def ", "function ", "public "],
    "classes": ["class "],
    "imports": ["import ", "require"],
}


def _split_word_groups(groups: dict[str, str]) -> dict[str, list[str]]:
    return {name: words.split() for name, words in groups.items()}


def _size_features(code: SearchableText) -> dict[str, Column]:
    return {
        "chars": F.length(code.text),
        "lines": line_count(code.text),
        "words": word_count(code.text),
    }


def _to_flags(conditions: dict[str, Column]) -> dict[str, Column]:
    return {name: to_flag(condition) for name, condition in conditions.items()}


def keyword_counts(code: SearchableText) -> dict[str, Column]:
    """Return 28 count features covering size, syntax and security keywords."""
    return {
        **_size_features(code),
        **count_term_groups(code.text, SYNTAX_TOKENS),
        **count_term_groups(code.folded, _split_word_groups(KEYWORD_GROUPS)),
        "hardcoded": total(
            to_flag(code.has(pattern)) for pattern in CREDENTIAL_PATTERNS
        ),
    }


def indicator_features(code: SearchableText) -> dict[str, Column]:
    """Return three size metrics and 22 indicators of injection, path traversal, secrets, deserialization and weak crypto."""
    num_lines = line_count(code.text)
    indicators = {
        "has_select_statement": code.has("select") & code.has("from|where"),
        "has_insert_statement": code.has("insert into"),
        "has_update_statement": code.has("update") & code.has("set"),
        "has_delete_statement": code.has("delete from"),
        "uses_statement_not_prepared": code.has("createstatement")
        & ~code.has("preparedstatement"),
        "has_sql_concat": code.has(r"(select|insert|update|delete).*\+"),
        "uses_runtime_exec": code.has(r"runtime\.getruntime\(\)\.exec"),
        "uses_processbuilder": code.has("processbuilder"),
        "has_command_concat": code.has(r"(exec|processbuilder).*\+"),
        "uses_innerhtml": code.has("innerhtml"),
        "uses_document_write": code.has(r"document\.write"),
        "uses_eval": code.has(r"eval\("),
        "uses_file_operations": code.has(
            r"file\(|fileinputstream|fileoutputstream|path\.get"
        ),
        "has_path_concat": code.has(r"(file|path).*\+"),
        "has_dotdot_pattern": code.has(r"\.\."),
        "has_password_assignment": code.has(r"""password\s*=\s*["'][^"']{6,}["']"""),
        "has_api_key": code.has(
            r"""(api[_-]?key|secret)\s*=\s*["'][a-z0-9]{16,}["']"""
        ),
        "uses_readobject": code.has("readobject"),
        "uses_pickle": code.has(r"pickle\.loads|unpickle"),
        "uses_md5": code.has("md5"),
        "uses_sha1": code.has("sha1") & ~code.has("sha256"),
        "uses_des": code.has("des") & ~code.has("aes"),
    }
    return {
        "code_length": F.length(code.text),
        "line_count": num_lines,
        "comment_ratio": (occurrences(code.text, "//") + occurrences(code.text, "/*"))
        / num_lines,
        **_to_flags(indicators),
    }


def risk_conditions(code: SearchableText) -> dict[str, Column]:
    """Return the 13 risk flags as boolean columns."""
    return {
        **{name: code.has(pattern) for name, pattern in RISK_FLAG_PATTERNS.items()},
        **{name: code.exact(pattern) for name, pattern in STRING_FLAG_PATTERNS.items()},
    }


def flag_features(code: SearchableText) -> dict[str, Column]:
    """Return three size metrics and the 13 risk flags as 0/1 columns."""
    length = F.length(code.text)
    num_lines = line_count(code.text)
    size_metrics = {
        "code_length": length,
        "num_lines": num_lines,
        "avg_line_length": length / num_lines,
    }
    return {**size_metrics, **_to_flags(risk_conditions(code))}


def category_features(code: SearchableText) -> dict[str, Column]:
    """Return size metrics, topic term counts, punctuation counts and flags for safe or unsafe string handling."""
    string_handling = {
        "has_concat": code.exact(r" \+ "),
        "has_format": code.exact(r"\.format\("),
        "has_f_string": code.exact(STRING_FLAG_PATTERNS["has_f_string"]),
        "has_placeholder": code.exact(r"\?"),
        "has_traversal": code.exact(r"\.\./|\.\.\\"),
        "has_prepared": code.has("prepared"),
        "has_escaping": code.has("escape|sanitize"),
    }
    return {
        **_size_features(code),
        **count_term_groups(
            code.folded, _split_word_groups(TOPIC_TERMS), distinct=True
        ),
        **count_term_groups(
            code.text, {"indicator_terms": INJECTION_FRAGMENTS}, distinct=True
        ),
        **count_term_groups(code.text, STRUCTURE_TOKENS),
        **_to_flags(string_handling),
    }


def capability_flags(code: SearchableText) -> dict[str, Column]:
    """Return file-level boolean flags for SQL, code execution, shell, network and crypto usage."""
    return {
        "has_sql": code.has("select|insert"),
        "has_exec": code.has(r"exec\(|eval\("),
        "has_shell": code.exact(r"subprocess|os\.system"),
        "has_network": code.exact("requests|urllib|socket"),
        "has_crypto": code.exact("hashlib") | code.has("crypto"),
    }
