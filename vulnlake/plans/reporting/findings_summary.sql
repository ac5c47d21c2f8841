-- uses: distinct_findings
SELECT repo, dimension, category, sum(counted)::BIGINT AS findings
FROM (
    SELECT repo, 'level' AS dimension, level AS category, 1 AS counted FROM distinct_findings
    UNION ALL SELECT repo, 'type', coalesce(vuln_type, 'Unknown'), 1 FROM distinct_findings
    UNION ALL SELECT repo, 'method', coalesce(detection_method, 'Unknown'), 1 FROM distinct_findings
    UNION ALL SELECT repo, 'level', unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW']), 0 FROM distinct_findings
)
GROUP BY ALL
