-- uses: source_tree_load, ci_rule_scan
WITH tree AS (
    SELECT repo, file_id FROM source_files
    QUALIFY row_number() OVER (PARTITION BY repo, file_path ORDER BY committed_at DESC, file_id DESC) = 1
)
SELECT t.repo, count(DISTINCT l.file_id) AS total_files,
    count(DISTINCT l.file_id) FILTER (status <> 'unreadable') AS scanned_files,
    count(DISTINCT f.file_id) AS files_with_findings, count(f.file_id) AS findings,
    count(DISTINCT cwe_id) AS unique_cwes,
    count(*) FILTER (risk_level = 'CRITICAL') AS critical,
    count(*) FILTER (risk_level = 'HIGH') AS high,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium,
    critical = 0 AS passed
FROM tree t LEFT JOIN source_tree_load l ON l.file_id = t.file_id LEFT JOIN ci_rule_scan f ON f.file_id = t.file_id
GROUP BY t.repo
