-- uses: advisories_with_overall
SELECT source, cwe_id, (row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, cwe_id))::INT AS place,
    count(*) AS mentions, count(DISTINCT doc_id) AS advisories
FROM (SELECT source, doc_id, unnest(cwes) AS cwe_id FROM advisories_with_overall)
WHERE cwe_id IS NOT NULL
GROUP BY source, cwe_id
QUALIFY place <= 20
