-- uses: distinct_findings
WITH scans AS (
    SELECT repo, scanner, scan_id, min(scanned_at) AS scanned_at, list(DISTINCT [file_path, cwe]) AS found
    FROM distinct_findings
    GROUP BY ALL
), paired AS (
    SELECT *, lag(scan_id) OVER series AS previous_scan_id, coalesce(lag(found) OVER series, []) AS found_before
    FROM scans
    WINDOW series AS (PARTITION BY repo, scanner ORDER BY scanned_at, scan_id)
)
SELECT repo, scanner, scan_id, scanned_at, previous_scan_id, len(found) AS issues,
    len(list_intersect(found, found_before)) AS persisting, issues - persisting AS introduced,
    len(found_before) - persisting AS resolved
FROM paired
