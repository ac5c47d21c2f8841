"""End-to-end tests for the ML jobs on small tables with injected vulnerabilities and edge cases.

All code and text samples are synthetic.
"""

import json
import random

import numpy as np
import pytest
from tests.support import LakeHarness, day_timestamp, make_source_file
from vulnlake.cli import discover_jobs
from vulnlake.sources.schemas import TABLE_SCHEMAS

STATEMENTS = {
    "SAFE": "items.append({name}.strip())",
    "CWE-78": "Runtime.getRuntime().exec('ls ' + {name})",
    "CWE-502": "new ObjectInputStream({name}).readObject()",
}
C_STATEMENTS = {True: "strcpy(buffer, {name});", False: "count += length_of({name});"}
EDGE_CASE_TEXTS = (None, "", " \n\t", "\0\ufeff\U0001f600", "x" * 40_000, "}\n" * 100)
EDGE_CASE_IDS = range(1000, 1000 + len(EDGE_CASE_TEXTS))

SMALL_MODEL_PARAMS = {
    "random_forest": {"numTrees": 5},
    "gradient_boosting": {"maxIter": 2},
    "svm": {"maxIter": 3},
}


def label_of(key):
    return ("SAFE", "CWE-78", "SAFE", "CWE-502")[key % 4]


def random_identifier(key):
    rng = random.Random(key)
    return "".join(rng.choices("bcdfghjklm", k=rng.randrange(4, 12)))


def make_python_function(key):
    name = random_identifier(key)
    return f"def handle_{name}({name}):\n    {STATEMENTS[label_of(key)].format(name=name)}\n    return {name}"


def make_java_class(key):
    statement = STATEMENTS[label_of(key)].format(name=random_identifier(key))
    return f"public class Handler{key} {{\n  void run() {{\n    begin();\n    {statement};\n    end();\n  }}\n}}"


def c_function(key):
    statement = C_STATEMENTS[label_of(key) != "SAFE"].format(
        name=random_identifier(key)
    )
    return f"void handle_{key}(char *{random_identifier(key)}) {{\n    prepare_the_buffer();\n    {statement}\n}}"


def make_advisory(key):
    is_severe = label_of(key) != "SAFE"
    impact = "remote code execution by anyone" if is_severe else "a misaligned label"
    return {
        "description": f"The {random_identifier(key % 9)} module allows {impact}.",
        "severity": "CRITICAL" if is_severe else "LOW",
        "cvss_score": 9.5 if is_severe else 2.0,
        "cwes": [f"CWE-{key % 3}"],
        "published": f"2025-0{1 + key % 2}-01",
    }


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    lake = LakeHarness(
        spark, tmp_path_factory.mktemp("data"), tmp_path_factory.mktemp("output")
    )
    edge_cases = list(zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS))
    snippets = [(key, make_python_function(key)) for key in range(120)] + edge_cases
    samples = [
        {"sample_id": key, "code": code, "cwe_id": label_of(key)}
        for key, code in snippets
    ]
    unlabelled = {"sample_id": -1, "code": "x = 1"}
    lake.put(
        "code_samples",
        [
            unlabelled,
            *({**row, "is_vulnerable": row["cwe_id"] != "SAFE"} for row in samples),
        ],
    )
    files = [
        make_source_file(key, "app.py", make_python_function(key))
        for key in range(200, 220)
    ]
    files += [
        make_source_file(key, "App.java", make_java_class(key), repo_language="java")
        for key in range(300, 360)
    ]
    files += [
        make_source_file(400, "app.c", "\n".join(map(c_function, range(400, 412))))
    ]
    for index, extension in enumerate((".py", ".java", ".c")):
        files += [
            make_source_file(key + 10 * index, f"odd{extension}", text)
            for key, text in edge_cases
        ]
    lake.put("source_files", files)
    functions = [(key, c_function(key)) for key in range(80)] + edge_cases
    lines = [
        (key, json.dumps({"func": code, "target": int(label_of(key) != "SAFE")}))
        for key, code in functions
    ]
    lake.put("function_lines", [{"line_id": key, "line": line} for key, line in lines])
    advisories = [(key, make_advisory(key)) for key in range(200)]
    advisories += [
        (key, {"description": text, "cwes": [None], "published": "2025-02-30"})
        for key, text in edge_cases
    ]
    metadata = {"source": "CVE", "collected_at": day_timestamp(0)}
    lake.put(
        "advisory_store",
        [
            {"doc_id": key, "advisory_id": f"A-{key}", **metadata, **row}
            for key, row in advisories
        ],
    )
    for table in ("fix_records", "cwe_catalog"):
        lake.put(table, [])
    return lake


def run(lake, name, **options):
    return lake.run(discover_jobs()[name], **options).toArrow().to_pandas()


@pytest.fixture(scope="module")
def with_snippet_models(planted):
    stage_params = {"detector": {"maxIter": 2}, "weakness": {"numTrees": 5}}
    run(planted, "two_stage_training", settings=stage_params)
    run(planted, "segment_model_training", settings=stage_params)
    run(planted, "snippet_model_comparison", settings=SMALL_MODEL_PARAMS)
    return planted


@pytest.mark.parametrize(
    ("scan", "is_finding", "names_the_weakness"),
    [
        ("two_stage_scan", "is_finding", True),
        ("overlap_model_scan", "reported", True),
        ("segment_model_scan", "is_finding", True),
        ("balanced_scan", "reported", True),
        ("context_scan", "cwe_id.notna()", True),
    ],
)
def test_scan_detects_exactly_the_injected_vulnerabilities(
    with_snippet_models, scan, is_finding, names_the_weakness
):
    df = run(with_snippet_models, scan).query("200 <= file_id < 220")
    findings_df = df.query(is_finding, engine="python")
    assert len(df) == 20 and sorted(findings_df.file_id) == [
        key for key in range(200, 220) if label_of(key) != "SAFE"
    ]
    if names_the_weakness:
        assert (findings_df.cwe_id == findings_df.file_id.map(label_of)).all()
