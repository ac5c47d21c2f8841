"""Small hand-computed cases covering each job's ties, nulls and limits. All test data is synthetic."""

import json
import math
from datetime import date

import pytest

from tests.support import day_timestamp, make_source_file
from vulnlake.cli import discover_jobs


@pytest.fixture
def answer(lake):
    """Return a helper that runs a job and returns selected columns as sorted tuples, with floats rounded to four places."""

    def run_job(job, column_names, where=lambda row: True, **options):
        rows = [
            [row[name] for name in column_names.split()]
            for row in lake.rows(discover_jobs()[job], **options)
            if where(row)
        ]
        return sorted(
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    return run_job


def make_rows_with_ids(id_column, **columns):
    return [
        {id_column: row_id, **dict(zip(columns, values))}
        for row_id, values in enumerate(zip(*columns.values()), 1)
    ]


def put_advisories(lake, **columns):
    rows = make_rows_with_ids("doc_id", **columns)
    lake.put(
        "advisory_store",
        [{"source": "CVE", "advisory_id": str(row["doc_id"]), **row} for row in rows],
    )


def overall(row):
    return row["source"] == "ALL"


def nonzero(lake, job):
    rows = sorted(
        lake.rows(discover_jobs()[job]), key=lambda row: next(iter(row.values()))
    )
    return [
        {name: value for name, value in list(row.items())[1:] if value} for row in rows
    ]


def test_cvss_boxplot_and_histogram(lake, answer):
    put_advisories(lake, cvss_score=[0.0, 4.0, 5.0, 5.0, 6.0, 8.0, None])
    boxplot_columns = (
        "scored q1 median q3 whisker_low whisker_high outliers_low outliers_high"
    )
    assert answer("cvss_boxplot", boxplot_columns, overall) == [
        (6, 4.25, 5.0, 5.75, 4.0, 8.0, 1, 0)
    ]
    nonempty_bins = answer(
        "cvss_histogram", "bin advisories", lambda row: row["advisories"]
    )
    assert nonempty_bins == [(0, 1), (15, 1), (18, 2), (22, 1), (29, 1)]


def test_cvss_density_with_two_scores(lake, answer):
    put_advisories(lake, cvss_score=[4.0, 6.0, None])
    bandwidth = 2**0.5 * 2**-0.2
    expected = round(
        sum(math.exp(-((distance / bandwidth) ** 2) / 2) for distance in (1, 3))
        / 2
        / bandwidth
        / math.tau**0.5,
        4,
    )
    assert answer(
        "cvss_density", "x density", lambda row: row["point"] in (0, 999)
    ) == [(3, expected), (7, expected)]


def test_advisory_counts(lake, answer):
    put_advisories(
        lake,
        source=["CVE", "CVE", "NVD", "GitHub"],
        severity=["high", "HIGH", "low", " low"],
        cwes=[["CWE-9", "CWE-9", None], ["CWE-79"], ["CWE-79", "CWE-1"], None],
        published=[
            "2025-01-31T23:30:00-02:00",
            "2025-02-30",
            "2025-02-01",
            "2024-12-31",
        ],
    )
    distribution = answer(
        "severity_distribution", "place advisories percent source_total", overall
    )
    assert distribution == [
        (1, 1, 33.3333, 4),
        (2, 0, 0, 4),
        (3, 2, 66.6667, 4),
        (4, 0, 0, 4),
        (5, 0, 0, 4),
    ]
    ranked = answer("top_cwes", "place cwe_id mentions advisories", overall)
    assert ranked == [(1, "CWE-79", 2, 2), (2, "CWE-9", 2, 1), (3, "CWE-1", 1, 1)]
    monthly_counts = answer(
        "monthly_trend", "month advisories cve_rows nvd_rows github_rows"
    )
    assert monthly_counts == [
        (date(2024, 12, 1), 1, 0, 0, 1),
        (date(2025, 2, 1), 2, 1, 1, 0),
    ]
    flags = answer(
        "advisory_cwe_features", "doc_id cwe_count has_dangerous_cwe top_cwe_flags"
    )
    assert flags == [
        (1, 2, 0, [0, 1, 0]),
        (2, 1, 1, [1, 0, 0]),
        (3, 2, 1, [1, 0, 1]),
        (4, 0, 0, [0, 0, 0]),
    ]


def test_advisory_text_features(lake, answer):
    put_advisories(
        lake,
        source=["GitHub", "NVD"],
        description=["Severe SQL", None],
        summary=["injections  leak"] * 2,
    )
    keyword_features = {
        "has_injection": 1,
        "has_sql_injection": 1,
        "has_leak": 1,
        "urgency_score": 1,
    }
    assert nonzero(lake, "advisory_text_features") == [
        {"desc_length": 27, "desc_word_count": 4, **keyword_features},
        {},
    ]
    assert answer("advisory_scaled_features", "doc_id desc_length cwe_count") == [
        (1, 1, 0),
        (2, -1, 0),
    ]


def test_tfidf_applies_min_and_max_document_frequency(lake, answer):
    """With equal document frequency, term frequencies of 2 and 1 give weights of 2/sqrt(5) and 1/sqrt(5)."""
    put_advisories(
        lake, description=["Heap heap the bug x", "bug all heap once", "all", None]
    )
    weights = answer(
        "advisory_word_tfidf", "term tf df weight", lambda row: row["doc_id"] == 1
    )
    assert weights == [("bug", 1, 2, 0.4472), ("heap", 2, 2, 0.8944)]
    lake.put(
        "code_samples",
        make_rows_with_ids("sample_id", code=["AAAb-zz", "aa+ab*zz", "zz"]),
    )
    weights = answer(
        "code_char_tfidf", "term tf df weight", lambda row: row["sample_id"] == 1
    )
    assert weights == [("aa", 2, 2, 0.8944), ("ab", 1, 2, 0.4472)]
    term_counts = answer(
        "code_word_char_tfidf", "term tf", lambda row: row["sample_id"] == 1
    )
    assert term_counts == [
        (" a", 1),
        (" aa", 1),
        ("a", 3),
        ("aa", 2),
        ("ab", 1),
        ("b", 1),
    ]


def test_code_features(lake):
    lake.put(
        "code_samples",
        make_rows_with_ids(
            "sample_id", code=['Execute("select " + md5)\n// ../', None]
        ),
    )
    sizes = {"chars": 31, "lines": 2, "words": 6}
    syntax_counts = {
        "parens": 1,
        "dots": 2,
        "pluses": 1,
        "quotes": 2,
        "line_comments": 1,
    }
    keyword_counts = {"sql_words": 1, "exec_words": 1, "weak_crypto": 1, "sinks": 2}
    assert nonzero(lake, "code_keyword_counts") == [
        {**sizes, **syntax_counts, **keyword_counts},
        {"lines": 1},
    ]
    term_counts = {
        "sql_terms": 3,
        "exec_terms": 1,
        "crypto_terms": 1,
        "danger_terms": 3,
        "indicator_terms": 1,
    }
    syntax_features = {
        "pluses": 1,
        "double_quotes": 2,
        "parens": 1,
        "has_concat": 1,
        "has_traversal": 1,
    }
    assert nonzero(lake, "code_category_features") == [
        {**sizes, **term_counts, **syntax_features},
        {"lines": 1},
    ]
    flags = dict.fromkeys(
        ["has_sql_keywords", "has_crypto", "has_string_concat", "has_path_traversal"], 1
    )
    assert nonzero(lake, "code_flag_features")[0] == dict(
        flags, code_length=31, num_lines=2, avg_line_length=15.5
    )
    indicators = dict.fromkeys(
        ["has_sql_concat", "has_command_concat", "has_dotdot_pattern", "uses_md5"], 1
    )
    assert nonzero(lake, "code_indicator_features")[0] == dict(
        indicators, code_length=31, line_count=2, comment_ratio=0.5
    )


def test_primary_and_alternate_vulnerability_type_precedence(lake, answer):
    lake.put(
        "code_samples",
        make_rows_with_ids(
            "sample_id", code=['key = "../made-up"', "system(md5)", "a.innerHTML", None]
        ),
    )
    assert answer("vulnerability_types", "sample_id cwe_id alt_type") == [
        (1, "CWE-798", "Path Traversal"),
        (2, "CWE-78", "OS Command Injection"),
        (3, "CWE-79", "Potential Vulnerability"),
        (4, "CWE-Unknown", "Potential Vulnerability"),
    ]


def test_mined_features_are_ordered_by_name(lake):
    java = "public class A {\n  int a;\n  void f() {\n    while (a > 0) { a--; }\n    eval(a);\n  }\n}"
    files = [
        ("A.java", java, "java"),
        ("a.js", java.replace("int a;", "a => a"), "javascript"),
    ]
    lake.put(
        "source_files",
        [
            make_source_file(file_id, *file[:2], repo_language=file[2])
            for file_id, file in enumerate(files)
        ],
    )
    rows = sorted(
        lake.rows(discover_jobs()["mined_feature_matrix"]),
        key=lambda row: row["file_id"],
    )
    names = lake.latest("mined_feature_matrix").read_document("feature_names.json")
    parsed, unparsed = (
        {name: value for name, value in zip(names, row["features"]) if value}
        for row in rows
    )
    count_features = [
        "class_declarations",
        "method_declarations",
        "method_calls",
        "risky_calls",
        "while_loops",
        "uses_eval",
    ]
    assert (
        len(names) == 34
        and names == sorted(names)
        and [row["parsed"] for row in rows] == [True, False]
    )
    assert parsed == {
        **dict.fromkeys(count_features, 1),
        "code_length": len(java),
        "line_count": 7,
    }
    assert unparsed == {"uses_eval": 1, "code_length": len(java), "line_count": 7}


def test_cwe_knowledge_base_and_keyword_matching(lake, answer):
    put_advisories(
        lake,
        description=[
            "SQL query, with query and evaluation",
            None,
            "weak path path2 weak",
        ],
        cwes=[["CWE-8", "CWE-8"], ["", "CWE-8"], ["other", "CWE-89"]],
        cvss_score=[6.0, None, None],
    )
    catalog = [
        ("CWE-8", ["Query", "", None, "query"]),
        ("CWE-89", ["sql"]),
        ("CWE-1", None),
    ]
    lake.put(
        "cwe_catalog",
        [
            {"cwe_id": cwe_id, "name": f"Of {cwe_id}", "keywords": keywords}
            for cwe_id, keywords in catalog
        ],
    )
    knowledge_base = answer(
        "cwe_knowledge_base", "cwe_id total_cves avg_score keywords"
    )
    assert knowledge_base == [
        ("CWE-8", 2, 6.0, ["eval", "query", "sql"]),
        ("CWE-89", 1, None, []),
    ]
    assert answer("keyword_inverse_index", "keyword names") == [
        (keyword, ["Of CWE-8"]) for keyword in knowledge_base[0][3]
    ]
    matches = answer("keyword_cwe_match", "doc_id cwe_id keywords_hit declared")
    assert matches == [(1, "CWE-8", ["query"], True), (1, "CWE-89", ["sql"], False)]
    assert answer("cwe_top_keywords", "cwe_id place word") == [
        ("CWE-8", 1, "query"),
        ("CWE-8", 2, "evaluation"),
        ("CWE-89", 1, "weak"),
        ("CWE-89", 2, "path"),
    ]


def test_category_limits_sampling_quotas_and_class_weights(lake, answer):
    put_advisories(
        lake, description=["a weak secret"] * 519, cwes=[["", "CWE-1"]] * 519
    )
    boundary_rows = answer(
        "category_keyword_mining",
        "category place cwe_id",
        lambda row: row["place"] in (30, 31),
    )
    assert boundary_rows == [
        ("crypto", 30, "CWE-1"),
        ("hardcoded", 30, "CWE-1"),
        ("hardcoded", 31, "CWE-1"),
    ]
    lake.put(
        "cwe_catalog",
        [{"cwe_id": "CWE-22", "keywords": ["weak"]}, {"cwe_id": "CWE-190"}],
    )
    cwe_ids = ["CWE-22"] * 60 + ["CWE-190"] * 140 + [None]
    lake.put(
        "code_samples",
        make_rows_with_ids("sample_id", code=[" ", *"x" * 200], cwe_id=cwe_ids),
    )
    boundary_rows = answer(
        "quota_sample",
        "sample_id advisories quota place",
        lambda row: row["place"] >= 50,
    )
    assert boundary_rows == [(51, 519, 51, 50), (52, 519, 51, 51), (110, 0, 50, 50)]
    weights = answer(
        "class_weights", "label_index label share balanced_weight complement_weight"
    )
    assert weights == [
        (0, "CWE-190", 0.7, 0.7143, 0.3),
        (1, "CWE-22", 0.3, 1.6667, 0.7),
    ]


def test_fix_summaries_must_exceed_100_characters(lake, answer):
    summaries = ["a" * 100, "a" * 101, "a" * 101, None]
    cwe_ids = ["CWE-1", " CWE-20CWE-7", "cwe-3", "CWE-4"]
    lake.put(
        "fix_records",
        make_rows_with_ids("record_id", summary=summaries, cwe_id=cwe_ids),
    )
    assert answer("fix_summary_extract", "record_id label") == [
        (2, "CWE-20"),
        (3, "CWE-Unknown"),
    ]


def test_feed_views_use_latest_records(lake, answer):
    def make_affected(*packages):
        return [
            {"package": {"ecosystem": ecosystem, "name": name}}
            for ecosystem, name in packages
        ]

    def make_page(**published_by_id):
        return [
            {"cve": {"id": cve_id, "published": published}}
            for cve_id, published in published_by_id.items()
        ]

    packages = [
        make_affected(("go", "old")),
        make_affected(*zip(["npm"] * 3, "bab")),
        make_affected(("npm", "a"), ("", "c")),
    ]
    fetch_columns = dict(
        fetched_at=[day_timestamp(0)] * 3,
        ghsa_id="AAB",
        published_at=[None, None, "2020-01-01"],
    )
    lake.put(
        "ghsa_feed",
        make_rows_with_ids("fetch_id", **fetch_columns, vulnerabilities=packages),
    )
    assert answer("ghsa_ecosystem_latest", "place ghsa_id package_names") == [
        (1, "B", ["a"]),
        (2, "A", ["a", "b"]),
    ]
    ranked = answer(
        "top_ecosystems",
        "place ecosystem affected_packages advisories distinct_packages",
    )
    assert ranked == [(1, "npm", 4, 2, 2), (2, "", 1, 1, 1)]
    pages = [
        make_page(
            a="2025-12-02", b="2025-12-01T23:59:59", c="2025-12-20", d="2026-01-01"
        ),
        make_page(c=None),
    ]
    lake.put(
        "nvd_pages",
        make_rows_with_ids(
            "page_id", fetched_at=[day_timestamp(0)] * 2, vulnerabilities=pages
        ),
    )
    assert answer("nvd_recent", "cve_id age_days") == [("a", 30), ("d", 0)]


def test_legacy_mining_does_not_fall_back_to_older_valid_file(lake, answer):
    def make_body(*cwe_ids):
        references = [
            {"url": "https://example.org/commit/1"},
            {"url": "https://example.org/Patch"},
        ]
        problem_types = {
            "problemtype_data": [
                {"description": [{"value": value} for value in cwe_ids]}
            ]
        }
        return json.dumps(
            {
                "cve": {
                    "problemtype": problem_types,
                    "references": {"reference_data": references},
                }
            }
        )

    paths = [f"legacy/2021/{name}.json" for name in "AABB"]
    bodies = [make_body("n/a", "CWE-2"), "[", make_body("CWE-3"), make_body()]
    lake.put(
        "cve_files",
        make_rows_with_ids(
            "file_id", file_path=paths, body=bodies, collected_at=[day_timestamp(0)] * 4
        ),
    )
    assert answer("legacy_cve_mining", "cve_id cwes patch_urls") == [
        ("A", ["CWE-2"], ["https://example.org/commit/1"])
    ]


def test_weakness_exposure(lake, answer):
    lake.put(
        "source_files",
        [make_source_file(file_id, "a.py", "eval(x)\nmd5(x)") for file_id in (1, 2)],
    )
    published = ["2025-12-02", "2026-01-02"]
    put_advisories(
        lake,
        cwes=[["CWE-78", "CWE-78"], ["CWE-78"]],
        cvss_score=[8.0, 0.0],
        published=published,
    )
    exposure = answer(
        "weakness_exposure",
        "place cwe_id findings paths advisories recent_advisories mean_score",
    )
    assert exposure == [
        (1, "CWE-78", 2, 1, 2, 1, 8.0),
        (2, "CWE-327", 2, 1, 0, 0, None),
    ]


def test_findings_reports(lake, answer):
    rows = make_rows_with_ids(
        "finding_id",
        scan_id=[9, 9, 9, 9, 5, 5],
        scanned_at=[day_timestamp(0)] * 4 + [day_timestamp(1)] * 2,
        file_path="aaabac",
        line_start=[None, 7, 3, 1, 50, 1],
        cwe_id=["CWE-1", None, "CWE-1", None, "CWE-1", "CWE-2"],
        probable_cwes=[None, [None, "CWE-1", "CWE-2"], ["CWE-1"], [], None, None],
        probability=[0.9, 0.9, None, None, None, None],
        confidence=[90.0, None, 0.5, None, None, None],
        risk_level=["high", "HIGH", "odd", None, "low", "low"],
    )
    lake.put(
        "scan_findings",
        [{"repo": "r", "scanner": "s", **row} for row in rows + rows[:1]],
    )
    lake.put("cwe_catalog", [{"cwe_id": "CWE-1", "name": "One"}])
    columns = "cwe findings first_finding_id best_finding_id"
    deduped = answer("findings_dedupe", columns, lambda row: row["scan_id"] == 9)
    assert deduped == [("CWE-1", 3, 3, 2), ("CWE-Unknown", 1, 4, 4)]
    comparison = answer(
        "scan_comparison",
        "scan_id previous_scan_id issues persisting introduced resolved",
    )
    assert comparison == [(5, 9, 2, 1, 1, 1), (9, None, 2, 0, 2, 0)]
    by_cwe = answer("findings_by_cwe", "place name findings percent")
    assert by_cwe == [
        (1, "One", 4, 66.6667),
        (2, "Unknown", 2, 33.3333),
        (3, "Unknown", 1, 16.6667),
    ]
    top_files = answer(
        "findings_top_files", "place file_path findings scans badge", limit=2
    )
    assert top_files == [(1, "a", 4, 2, "high"), (2, "b", 1, 1, "medium")]
    by_level = answer(
        "findings_summary", "category findings", lambda row: row["dimension"] == "level"
    )
    assert by_level == [
        ("CRITICAL", 0),
        ("HIGH", 2),
        ("LOW", 2),
        ("MEDIUM", 0),
        ("UNKNOWN", 2),
    ]


def test_evaluation_metrics_from_logged_scores(lake, answer):
    """The predicted labels are CWE-79 (by tie-break), SAFE, CWE-89 and SAFE."""
    class_probs = [
        {"SAFE": 0.5, "CWE-79": 0.5},
        {"SAFE": 0.6, "CWE-79": 0.4},
        {"CWE-89": 0.6, "CWE-79": 0.4},
        {"SAFE": 1.0},
    ]
    rows = make_rows_with_ids(
        "score_id",
        reviewed_label=["CWE-79", "CWE-79", "SAFE", "SAFE", None],
        p_code=[0.9, 0.7, 0.7, 0.1, 0.69],
        class_probs=[
            [{"label": label, "p": p} for label, p in probs.items()]
            for probs in (*class_probs, {})
        ],
    )
    lake.put(
        "model_scores",
        [
            {"model": "m", "scored_at": day_timestamp(0), **row}
            for row in rows + rows[:1]
        ],
    )
    cells = answer("confusion_matrix", "true_label predicted_label chunks")
    assert [chunks for _, _, chunks in cells] == [1, 0, 1, 0, 0, 0, 0, 1, 1]
    assert answer(
        "classification_report", "kind label support precision recall f1 auc"
    ) == [
        ("class", "CWE-79", 2, 1, 0.5, 0.6667, 0.875),
        ("class", "CWE-89", 0, 0, 0, 0, None),
        ("class", "SAFE", 2, 0.5, 0.5, 0.5, 0.5),
        ("macro", "", 4, 0.5, 0.3333, 0.3889, 0.6875),
        ("weighted", "", 4, 0.75, 0.5, 0.5833, 0.6875),
    ]
    curve = answer("roc_pr_curves", "threshold recall false_positive_rate precision")
    assert curve == [(0.1, 1, 1, 0.5), (0.7, 1, 0.5, 0.6667), (0.9, 0.5, 0, 1)]
    assert answer(
        "two_stage_decisions",
        "score_id cwe_id severity lenient_cwe_id lenient_confidence",
    ) == [
        (1, "CWE-Unknown", "LOW", "CWE-79", 0.7),
        (2, "CWE-Unknown", "LOW", "CWE-Unknown", 0.7),
        (3, "CWE-89", "CRITICAL", "CWE-89", 0.65),
    ]
