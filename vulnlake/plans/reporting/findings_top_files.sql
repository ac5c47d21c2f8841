-- uses: distinct_findings
SELECT repo, file_path, (row_number() OVER (PARTITION BY repo ORDER BY count(*) DESC, file_path))::INT AS place,
    count(*) AS findings, count(DISTINCT scan_id) AS scans, if(count(*) > 2, 'high', 'medium') AS badge
FROM distinct_findings
GROUP BY repo, file_path
QUALIFY place <= 10
