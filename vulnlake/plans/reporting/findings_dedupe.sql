-- uses: distinct_findings
SELECT scan_id, file_path, cwe, count(*) AS findings,
    first(finding_id ORDER BY line_start NULLS LAST, finding_id) AS first_finding_id,
    first(finding_id ORDER BY score DESC NULLS LAST, line_start NULLS LAST, finding_id) AS best_finding_id,
    max(score) AS best_score
FROM distinct_findings
GROUP BY scan_id, file_path, cwe
