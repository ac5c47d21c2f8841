"""Explicit schemas for the input tables and external JSON documents."""

_TEXTS_SCHEMA = "array<struct<lang: string, value: string>>"
_LINKS_SCHEMA = "array<struct<url: string>>"

_NVD_METRICS_SCHEMA = "array<struct<cvss_data: struct<base_score: double, base_severity: string, vector_string: string>>>"
NVD_ITEMS_SCHEMA = f"""array<struct<cve: struct<
    id: string, published: string, last_modified: string, vuln_status: string, descriptions: {_TEXTS_SCHEMA},
    metrics: struct<cvss_metric_v31: {_NVD_METRICS_SCHEMA}, cvss_metric_v30: {_NVD_METRICS_SCHEMA}, cvss_metric_v2: {_NVD_METRICS_SCHEMA}>,
    weaknesses: array<struct<description: {_TEXTS_SCHEMA}>>,
    configurations: array<struct<nodes: array<struct<
        cpe_match: array<struct<vulnerable: boolean, criteria: string>>>>>>,
    refs: {_LINKS_SCHEMA}>>>"""

GHSA_FIELDS = """ghsa_id string, cve_id string, summary string, description string, severity string,
    cvss struct<score: double, vector_string: string>, cwes array<struct<cwe_id: string>>,
    vulnerabilities array<struct<package: struct<ecosystem: string, name: string>,
        vulnerable_version_range: string, patched_versions: string, first_patched_version: string>>,
    published_at string, updated_at string, withdrawn_at string"""

# The first column of each table is its row identifier.
TABLE_SCHEMAS = {
    "cve_files": "file_id bigint, file_path string, collected_at timestamp, body string",
    "nvd_pages": f"""page_id bigint, fetched_at timestamp, start_index int, total_results int,
        vulnerabilities {NVD_ITEMS_SCHEMA}""",
    "ghsa_feed": f"fetch_id bigint, fetched_at timestamp, {GHSA_FIELDS}, refs {_LINKS_SCHEMA}",
    "advisory_store": """doc_id bigint, source string, advisory_id string, cve_id string, summary string,
        description string, severity string, cvss_score double, cwes array<string>, published string,
        collected_at timestamp""",
    "source_files": """file_id bigint, repo string, repo_language string, file_path string, committed_at timestamp,
        content string, raw_bytes binary""",
    "function_lines": "line_id bigint, line string",
    "fix_records": """record_id bigint, cve_id string, cwe_id string, summary string, project string,
        commit_id string, func_before string, func_after string, vul string""",
    "code_samples": "sample_id bigint, code string, lang string, is_vulnerable boolean, cwe_id string",
    "scan_findings": """finding_id bigint, scan_id bigint, repo string, scanner string, scanned_at timestamp,
        file_path string, line_start int, line_end int, vuln_type string, cwe_id string, probable_cwes array<string>,
        severity string, risk_level string, confidence double, probability double, detection_method string,
        code_snippet string""",
    "model_scores": """score_id bigint, model string, repo string, file_path string, line_start int,
        scored_at timestamp, p_code double, p_text double, text_class int,
        class_probs array<struct<label: string, p: double>>, reviewed_label string""",
    "cwe_catalog": "cwe_id string, name string, severity string, recommendation string, keywords array<string>",
    "scan_rules": """rule_id bigint, cwe_id string, regex string, ignore_case boolean, unless_text string,
        extensions array<string>, enabled boolean""",
}

_CVSS_SCHEMA = "struct<baseScore: double, baseSeverity: string>"
CVE_RECORD_SCHEMA = f"""struct<
    cveMetadata: struct<cveId: string, datePublished: string, dateUpdated: string>,
    containers: struct<cna: struct<
        descriptions: {_TEXTS_SCHEMA},
        metrics: array<struct<cvssV3_1: {_CVSS_SCHEMA}, cvssV3_0: {_CVSS_SCHEMA}, cvssV2_0: {_CVSS_SCHEMA}>>,
        affected: array<struct<vendor: string, product: string, versions: array<struct<version: string>>>>,
        references: {_LINKS_SCHEMA},
        problemTypes: array<struct<descriptions: array<struct<cweId: string>>>>>>>"""

LEGACY_CVE_RECORD_SCHEMA = f"""struct<cve: struct<
    problemtype: struct<problemtype_data: array<struct<description: array<struct<value: string>>>>>,
    description: struct<description_data: {_TEXTS_SCHEMA}>,
    references: struct<reference_data: {_LINKS_SCHEMA}>>>"""

LABELLED_FUNCTION_SCHEMA = (
    "struct<func: string, target: double, cwe: string, project: string>"
)

# Raw NVD API response page. Its items have the same fields as NVD_ITEMS_SCHEMA, in the same order.
_NVD_API_METRICS_SCHEMA = "array<struct<cvssData: struct<baseScore: double, baseSeverity: string, vectorString: string>>>"
NVD_API_PAGE_SCHEMA = f"""startIndex int, totalResults int, vulnerabilities array<struct<cve: struct<
    id: string, published: string, lastModified: string, vulnStatus: string, descriptions: {_TEXTS_SCHEMA},
    metrics: struct<
        cvssMetricV31: {_NVD_API_METRICS_SCHEMA}, cvssMetricV30: {_NVD_API_METRICS_SCHEMA}, cvssMetricV2: {_NVD_API_METRICS_SCHEMA}>,
    weaknesses: array<struct<description: {_TEXTS_SCHEMA}>>,
    configurations: array<struct<nodes: array<struct<
        cpeMatch: array<struct<vulnerable: boolean, criteria: string>>>>>>,
    references: {_LINKS_SCHEMA}>>>"""
