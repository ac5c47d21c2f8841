-- uses: nvd_ingest
SELECT cve_id, published, severity, cvss_score, floor(age / 86400)::INT AS age_days, len(cpes)::INT AS cpe_count
FROM (SELECT *, epoch(TIMESTAMP '2026-01-01') - epoch(published) AS age FROM nvd_ingest)
WHERE age BETWEEN 0 AND 30 * 86400
