"""Tests for custom rule scans on hand-written files and for the built-in scan's reports."""

import pytest

from tests.support import make_source_file
from vulnlake.plans.scanning.lines import (
    ci_quality_gate,
    ci_rule_scan,
    custom_rule_scan,
)

FILES = [
    make_source_file(1, "a.py", "run(cmd)\r\nRUN(cmd)  # checked\r\nrun\r\n(cmd)"),
    make_source_file(2, "b.c", "prerun(x); run(y); run(z)\n\nédge"),
    make_source_file(3, "gone.py", None),
]
RULES = [
    {"rule_id": 1, "regex": r"\brun\s*\(", "cwe_id": "CWE-78"},
    {
        "rule_id": 2,
        "regex": r"run\(",
        "ignore_case": True,
        "extensions": [None, ".py"],
        "cwe_id": "CWE-999",
    },
    {"rule_id": 3, "regex": r"cmd\)", "unless_text": "checked", "extensions": []},
    {"rule_id": 4, "regex": "^$", "unless_text": ""},
    {"rule_id": 5, "regex": "run", "enabled": False},
    {"rule_id": 6, "regex": "run("},
    {"rule_id": 7, "regex": r"(?<=é)\bdge$"},
]
# Each tuple is (file_id, line_no, rule_id).
EXPECTED_HITS = [
    (1, 1, 1),
    (1, 1, 2),
    (1, 1, 3),
    (1, 2, 2),
    (1, 4, 3),
    (2, 1, 1),
    (2, 2, 4),
    (2, 3, 7),
]


@pytest.fixture
def with_rules(lake):
    lake.put("source_files", FILES)
    lake.put("scan_rules", RULES)
    lake.put(
        "cwe_catalog",
        [{"cwe_id": "CWE-78", "name": "Command injection", "severity": "CRITICAL"}],
    )
    return lake


def to_hit_tuples(rows):
    return sorted((row["file_id"], row["line_no"], row["rule_id"]) for row in rows)


def test_custom_rules_match_per_line_and_invalid_rules_are_reported_without_failing(
    with_rules,
):
    rows = with_rules.rows(custom_rule_scan)
    assert to_hit_tuples(rows) == EXPECTED_HITS
    severities = {row["cwe_id"]: row["severity"] for row in rows}
    assert severities == {"CWE-78": "CRITICAL", "CWE-999": "MEDIUM", None: "MEDIUM"}
    (invalid_rule,) = with_rules.report("custom_rule_scan", "invalid_rules")
    assert invalid_rule == {"rule_id": 6, "regex": "run(", "problem": "Unclosed group"}


def test_rules_with_repeated_groups_handle_very_long_lines(with_rules):
    literal = '"' + "a\\n" * 14_000 + '"'
    long_file = make_source_file(
        4, "a.js", f'run(x)\nx = {literal}\n"open\n"k"\v"K" // checked'
    )
    with_rules.put("source_files", [*FILES, long_file])
    with_rules.put(
        "scan_rules",
        [
            RULES[0],
            {"rule_id": 8, "regex": r'"(\\.|[^"])*"'},
            {"rule_id": 9, "regex": r'(?<== )"(\\.|[^"])*"$', "extensions": [".js"]},
            {"rule_id": 10, "regex": r'^("k"\s){2}', "ignore_case": True},
            {
                "rule_id": 11,
                "regex": "(k|cmd)+",
                "unless_text": "checked",
                "extensions": [None, ".py"],
            },
        ],
    )
    expected = [
        (1, 1, 1),
        (1, 1, 11),
        (1, 4, 11),
        (2, 1, 1),
        (4, 1, 1),
        (4, 2, 8),
        (4, 2, 9),
        (4, 4, 8),
        (4, 4, 10),
    ]
    assert to_hit_tuples(with_rules.rows(custom_rule_scan)) == expected


def test_builtin_scan_reports_finding_details_and_unreadable_files(lake):
    lake.put(
        "source_files",
        [
            make_source_file(1, "a.py", "x = 1\n  EVAL (md5(x))\n"),
            make_source_file(2, "gone.py", None),
        ],
    )
    actual = sorted(
        (row["line_no"], row["rule_no"], row["code_snippet"])
        for row in lake.rows(ci_rule_scan)
    )
    assert actual == [(2, 6, "EVAL (md5(x))"), (2, 14, "EVAL (md5(x))")]
    assert all(
        row["description"] and row["recommendation"]
        for row in lake.report("ci_rule_scan", "findings")
    )
    counts_by_level = {
        row["risk_level"]: row["findings"]
        for row in lake.report("ci_rule_scan", "by_risk_level")
    }
    assert counts_by_level == {"CRITICAL": 1, "HIGH": 0, "MEDIUM": 1, "LOW": 0}
    assert [row["file_id"] for row in lake.report("ci_rule_scan", "unreadable")] == [2]


def test_quality_gate_passes_repository_without_scannable_files(lake):
    lake.put(
        "source_files",
        [
            make_source_file(1, "venv/a.py", "eval(x)"),
            make_source_file(2, "a.c", "eval(x)"),
        ],
    )
    (gate_result,) = lake.rows(ci_quality_gate)
    assert (
        gate_result["total_files"],
        gate_result["findings"],
        gate_result["passed"],
    ) == (0, 0, True)
