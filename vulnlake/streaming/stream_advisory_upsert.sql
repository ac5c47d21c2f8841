-- uses: cve_ingest, cve_deliveries
SELECT cve_id, file_id, collected_at, first_collected_at, description, severity, cvss_score, cwes, deliveries
FROM cve_ingest
JOIN (SELECT cve_id, min(collected_at) AS first_collected_at, count(*) AS deliveries FROM cve_deliveries GROUP BY ALL)
    USING (cve_id)
