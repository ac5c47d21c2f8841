-- uses: ci_rule_scan
WITH found AS (
    SELECT repo, cwe_id, count(*) AS findings, count(DISTINCT file_path) AS paths FROM ci_rule_scan GROUP BY ALL
), known AS (
    SELECT cwe_id, count(doc_id) AS advisories,
        count(*) FILTER (epoch(TIMESTAMP '2026-01-01') - epoch(iso_time(published)) BETWEEN 0 AND 30 * 86400)
            AS recent_advisories,
        avg(cvss_score) FILTER (cvss_score > 0) AS mean_score
    FROM (SELECT DISTINCT cwe_id FROM found) LEFT JOIN advisory_store ON list_contains(cwes, cwe_id)
    GROUP BY cwe_id
)
SELECT repo, cwe_id,
    (row_number() OVER (PARTITION BY repo ORDER BY findings DESC, advisories DESC, cwe_id))::INT AS place,
    findings, paths, advisories, recent_advisories, mean_score
FROM found JOIN known USING (cwe_id)
