-- uses: cve_ingest, nvd_ingest, ghsa_ingest
SELECT source, count(*) AS advisories,
    count(*) FILTER (severity = 'LOW') AS low,
    count(*) FILTER (severity = 'MEDIUM') AS medium,
    count(*) FILTER (severity = 'HIGH') AS high,
    count(*) FILTER (severity = 'CRITICAL') AS critical,
    count(*) FILTER (severity = 'UNKNOWN') AS "unknown",
    avg(cvss_score) AS mean_score, min(cvss_score) AS min_score, max(cvss_score) AS max_score
FROM (
    SELECT 'CVE' AS source, severity, cvss_score FROM cve_ingest
    UNION ALL SELECT 'NVD', severity, cvss_score FROM nvd_ingest
    UNION ALL SELECT 'GitHub', severity, cvss_score FROM ghsa_ingest
)
GROUP BY source
