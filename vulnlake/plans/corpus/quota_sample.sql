-- uses: keyword_cwe_match
SELECT sample_id, cwe_id, advisories, least(greatest(advisories // 10, 50), 200)::INT AS quota,
    (row_number() OVER (PARTITION BY cwe_id ORDER BY sample_id))::INT AS place
FROM code_samples
JOIN (
    SELECT cwe_id, count(doc_id) AS advisories FROM cwe_catalog LEFT JOIN keyword_cwe_match USING (cwe_id) GROUP BY ALL
) USING (cwe_id)
WHERE trimmed(code) <> ''
QUALIFY place <= quota
