-- uses: newest_cve_files
SELECT cve_id, file_id,
    coalesce(cna.descriptions[1].value, '') AS description,
    CASE WHEN metric IS NULL THEN 'UNKNOWN'
         WHEN v3 IS NOT NULL THEN coalesce(v3.baseSeverity, 'UNKNOWN')
         WHEN score >= 7 THEN 'HIGH' WHEN score >= 4 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
    score AS cvss_score,
    coalesce([d.cweId FOR d IN flatten([p.descriptions FOR p IN cna.problemTypes]) IF d.cweId <> ''], []) AS cwes,
    coalesce([{
        'vendor': coalesce(a.vendor, 'Unknown'),
        'product': coalesce(a.product, 'Unknown'),
        'versions': coalesce([coalesce(v.version, 'Unknown') FOR v IN a.versions], [])
    } FOR a IN cna.affected], []) AS products,
    coalesce([coalesce(r.url, '') FOR r IN cna."references"], []) AS ref_urls,
    iso_time(published_text) AS published,
    iso_time(updated_text) AS updated,
    collected_at
FROM (
    SELECT *, coalesce(metric.cvssV3_1, metric.cvssV3_0) AS v3,
        coalesce(coalesce(metric.cvssV3_1, metric.cvssV3_0, metric.cvssV2_0).baseScore, 0) AS score
    FROM (
        SELECT *, body ->> '$.cveMetadata.datePublished' AS published_text,
            body ->> '$.cveMetadata.dateUpdated' AS updated_text,
            ([m FOR m IN cna.metrics IF coalesce(m.cvssV3_1, m.cvssV3_0, m.cvssV2_0) IS NOT NULL])[1] AS metric
        FROM newest_cve_files
    )
)
