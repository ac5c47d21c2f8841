-- uses: newest_cve_files
WITH records AS (
    SELECT cve_id,
        ([d.cweId FOR d IN flatten([p.descriptions FOR p IN cna.problemTypes]) IF starts_with(d.cweId, 'CWE-')])[1]
            AS cwe_id,
        ([d.value FOR d IN cna.descriptions IF d.lang = 'en'])[1] AS description,
        coalesce(([coalesce(m.cvssV3_1, m.cvssV3_0).baseSeverity FOR m IN cna.metrics
                   IF coalesce(m.cvssV3_1, m.cvssV3_0) IS NOT NULL])[1], 'MEDIUM') AS severity
    FROM newest_cve_files
), focus AS (
    SELECT true AS in_focus, unnest(['CWE-89', 'CWE-78', 'CWE-79', 'CWE-22', 'CWE-798', 'CWE-327', 'CWE-502',
                                     'CWE-352', 'CWE-611', 'CWE-94']) AS cwe_id
)
SELECT cwe_id, coalesce(in_focus, false) AS in_focus, count(cve_id) AS cves,
    count(*) FILTER (severity = 'CRITICAL') AS critical, count(*) FILTER (severity = 'HIGH') AS high,
    count(*) FILTER (severity = 'MEDIUM') AS medium, count(*) FILTER (severity = 'LOW') AS low
FROM (SELECT * FROM records WHERE cwe_id IS NOT NULL AND description <> '') FULL JOIN focus USING (cwe_id)
GROUP BY ALL
