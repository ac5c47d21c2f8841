-- uses: distinct_findings
SELECT finding_id, scan_id, repo, file_path, line_start, level, score, cwe,
    coalesce(vuln_type, name, 'Unknown') AS title,
    coalesce(recommendation, 'Review code and apply security best practices') AS recommendation,
    if(length(code_snippet) > 200, left(code_snippet, 200) || '...', code_snippet) AS snippet,
    (row_number() OVER (PARTITION BY scan_id
        ORDER BY list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'UNKNOWN'], level), finding_id))::INT AS place
FROM distinct_findings LEFT JOIN cwe_catalog ON cwe_catalog.cwe_id = cwe
