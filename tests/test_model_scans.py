"""Tests that model scans on the supplied tables score every chunk and make decisions consistent with the scores."""

import re

import numpy as np
import pandas as pd
import pytest
from vulnlake.cli import main
from vulnlake.plans.reporting.findings import (
    findings_dedupe,
    findings_pages,
    findings_report,
    scan_comparison,
)
from vulnlake.plans.scanning.rules import vulnerability_types
from vulnlake.plans.scanning.two_stage import (
    is_overlap_finding,
    paired_model_scan,
    segment_model_scan,
)

WINDOW_KEY = ["file_id", "line_start"]
WEB_EXTENSIONS = (".py", ".js", ".java", ".php")
GETTER_PATTERN = r"\s*public\s+\w+\s+get\w+\(\)\s*\{\s*return\s+\w+;\s*\}\s*(?:\n|\Z)"


@pytest.fixture(scope="module")
def catalog_severity(supplied):
    severities = {
        entry["cwe_id"]: entry["severity"] for entry in supplied.table("cwe_catalog")
    }
    return lambda cwe_ids: [
        cwe_id and severities.get(cwe_id, "MEDIUM") for cwe_id in cwe_ids
    ]


def join_chunks(scan_df, chunks_df, join_keys=WINDOW_KEY):
    joined_df = scan_df.merge(
        chunks_df, on=join_keys, validate="1:1", suffixes=("", "_of_chunk")
    )
    assert len(joined_df) == len(scan_df) == len(chunks_df)
    return joined_df


def assert_reported(df, is_finding, cwe_column, sort_by, ascending):
    expected_df = (
        df[is_finding]
        .sort_values(sort_by, ascending=ascending)
        .groupby(["file_id", cwe_column])
        .head(1)
    )
    assert len(expected_df) and sorted(df.index[df.reported]) == sorted(
        expected_df.index
    )


def is_xss_false_positive(code, cwe_id, cwe_confidence):
    is_escaped = (
        (cwe_confidence < 0.6)
        & code.str.contains(r"model\.addAttribute")
        & ~code.str.contains("innerHTML|eval")
    )
    return (cwe_id == "CWE-79") & (code.str.match(GETTER_PATTERN) | is_escaped)


def get_expected_vulnerability_types(lake, snippets):
    lake.put(
        "code_samples",
        [
            {"sample_id": sample_id, "code": code}
            for sample_id, code in enumerate(snippets)
        ],
    )
    return (
        pd.DataFrame(lake.specified_rows(vulnerability_types.__name__))
        .set_index("sample_id")
        .sort_index()
    )


def test_context_scan(result, supplied, catalog_severity):
    df = join_chunks(result("context_scan"), result("context_rule_cascade"))
    is_rule_hit = df.verdict.isin(["sql", "command"])
    is_model_hit = df.probability >= 0.7
    assert (
        df.probability.notna() == (df.verdict_of_chunk == "undecided")
    ).all() and df.probability.nunique() > 1
    expected_methods = np.select(
        [is_rule_hit, is_model_hit], ["Pattern-based", "ML-based"], None
    )
    assert df.detection_method.tolist() == expected_methods.tolist()
    assert (
        df.confidence[is_rule_hit] == 0.95
    ).all() and df.severity.tolist() == catalog_severity(df.cwe_id)
    assert (
        sum(row["findings"] for row in supplied.report("context_scan", "by_method"))
        == df.cwe_id.notna().sum()
    )


def test_overlap_scan_suppresses_xss_in_getters_and_low_confidence_xss_in_templates(
    spark,
):
    getter = " public int getA() { return a; }\nrun();"
    template = 'model.addAttribute("a", a);'
    cases = [
        *(
            (getter, "CWE-79", 0.9, False),
            (getter, "CWE-89", 0.9, True),
            (f"x\n{getter}", "CWE-79", 0.9, True),
        ),
        *(
            (template, "CWE-79", 0.59, False),
            (template, "CWE-79", 0.6, True),
            (template, "CWE-22", 0.1, True),
        ),
        *(
            (f"{template} eval(a)", "CWE-79", 0.1, True),
            (f"{template} innerHTML", "CWE-79", 0.1, True),
        ),
    ]
    df = spark.createDataFrame(
        cases, "code string, top_cwe string, cwe_confidence double, expected boolean"
    )
    actual = (
        df.selectExpr("*", "0.4D AS probability")
        .select(is_overlap_finding(df["code"]))
        .collect()
    )
    assert [row[0] for row in actual] == [case[3] for case in cases]


def test_c_repository_scan(result, supplied):
    df = result("c_repository_scan")
    for job_name in ("c_chunks", "c_weakness_rules", "c_chunk_snippets"):
        df = join_chunks(df, result(job_name), ["file_id", "chunk_index"])
    assert (df.snippet == df.snippet_of_chunk).all() and (
        df.line_start == df.line_start_of_chunk
    ).all()
    assert (
        df.probable_cwes.map(list).tolist()
        == df.probable_cwes_of_chunk.map(list).tolist()
    )
    assert (
        df.is_finding == (df.confidence > 0.65)
    ).all() and 0 < df.is_finding.mean() < 1
    assert (df.groupby("code").confidence.nunique() == 1).all()
    expected_counts = df[df.is_finding].groupby("repo").file_id.nunique().to_dict()
    reported_counts = {
        row["repo"]: row["files_with_findings"]
        for row in supplied.report("c_repository_scan", "by_repo")
    }
    assert {
        repo: count for repo, count in reported_counts.items() if count
    } == expected_counts
