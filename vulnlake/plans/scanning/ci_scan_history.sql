-- uses: source_tree_load, ci_rule_scan
WITH scans AS (
    SELECT repo, max(committed_at) AS scanned_at,
        lag(max(committed_at)) OVER (PARTITION BY repo ORDER BY max(committed_at)) AS previous_scanned_at
    FROM source_files GROUP BY repo, date_trunc('month', make_timestamp(epoch_us(committed_at)))
), trees AS (
    SELECT s.repo, scanned_at, file_id
    FROM scans s JOIN source_files f ON f.repo = s.repo AND committed_at <= scanned_at
    QUALIFY row_number() OVER (PARTITION BY s.repo, scanned_at, file_path ORDER BY committed_at DESC, file_id DESC) = 1
), totals AS (
    SELECT s.repo, s.scanned_at, previous_scanned_at,
        count(DISTINCT l.file_id) FILTER (status <> 'unreadable') AS scanned_files, count(f.file_id) AS findings,
        count(*) FILTER (risk_level = 'CRITICAL') AS critical,
        coalesce(list(DISTINCT f.cwe_id || ' ' || f.file_path) FILTER (f.file_id IS NOT NULL), []) AS found
    FROM scans s LEFT JOIN trees t USING (repo, scanned_at)
        LEFT JOIN source_tree_load l ON l.file_id = t.file_id LEFT JOIN ci_rule_scan f ON f.file_id = t.file_id
    GROUP BY ALL
)
SELECT n.repo, n.scanned_at, n.previous_scanned_at, n.scanned_files, n.findings, n.critical, n.critical = 0 AS passed,
    len(n.found) AS issues, len(list_intersect(n.found, coalesce(p.found, []))) AS persisting,
    issues - persisting AS introduced, len(coalesce(p.found, [])) - persisting AS resolved
FROM totals n LEFT JOIN totals p ON p.repo = n.repo AND p.scanned_at = n.previous_scanned_at
