-- uses: distinct_findings
SELECT repo, make_timestamp(epoch_us(scanned_at))::DATE AS scan_day, count(*) AS findings,
    count(*) FILTER (level = 'CRITICAL') AS critical, count(*) FILTER (level = 'HIGH') AS high,
    max(scanned_at) AS last_scanned_at, critical > 0 AS blocked
FROM distinct_findings
GROUP BY repo, scan_day
