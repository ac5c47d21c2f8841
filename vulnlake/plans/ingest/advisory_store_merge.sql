-- uses: cve_ingest, nvd_ingest, ghsa_ingest
WITH incoming AS (
    SELECT 'CVE' AS source, cve_id AS advisory_id, description, severity, cvss_score, cwes, published, collected_at
    FROM cve_ingest
    UNION ALL SELECT 'NVD', cve_id, description, severity, cvss_score, cwes, published, fetched_at FROM nvd_ingest
    UNION ALL SELECT 'GitHub', ghsa_id, description, severity, cvss_score, cwes, published, fetched_at FROM ghsa_ingest
), written AS (
    SELECT i.source, i.advisory_id, if(s.doc_id IS NULL, 'inserted', 'updated') AS action,
        i.* EXCLUDE (source, advisory_id)
    FROM incoming i LEFT JOIN advisory_store s ON s.source = i.source AND s.advisory_id = i.advisory_id
    WHERE s.doc_id IS NULL OR i.collected_at >= s.collected_at
)
SELECT * FROM written
UNION ALL
SELECT source, advisory_id, 'kept', description, severity, cvss_score, coalesce(cwes, []), iso_time(published),
    collected_at
FROM advisory_store ANTI JOIN written USING (source, advisory_id)
