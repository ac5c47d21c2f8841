-- uses: source_tree_load, ci_rule_scan
SELECT v.repo, v.file_path, file_id, committed_at, versions, count(rule_no) AS findings,
    count(*) FILTER (risk_level = 'CRITICAL') AS critical, list_sort(list_distinct(list(cwe_id))) AS cwes
FROM (
    SELECT repo, file_path, file_id, committed_at, count(*) OVER (PARTITION BY repo, file_path) AS versions
    FROM source_files SEMI JOIN source_tree_load USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY repo, file_path ORDER BY committed_at DESC, file_id DESC) = 1
) v
LEFT JOIN ci_rule_scan USING (file_id)
GROUP BY ALL
