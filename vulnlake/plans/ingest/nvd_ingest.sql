WITH items AS (
    SELECT page_id, fetched_at, unnest(vulnerabilities).cve AS cve, generate_subscripts(vulnerabilities, 1) AS place
    FROM nvd_pages
), newest AS (
    SELECT *, coalesce(cve.metrics.cvss_metric_v31, []) || coalesce(cve.metrics.cvss_metric_v30, []) AS v3,
        coalesce(cve.metrics.cvss_metric_v2, []) AS v2
    FROM items
    WHERE cve.id <> ''
    QUALIFY row_number() OVER (PARTITION BY cve.id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
)
SELECT cve.id AS cve_id, page_id,
    coalesce(([d.value FOR d IN cve.descriptions IF d.lang = 'en'])[1], '') AS description,
    CASE WHEN len(v3) > 0 OR len(v2) = 0 THEN coalesce(cvss.base_severity, 'UNKNOWN')
         WHEN cvss.base_score >= 7 THEN 'HIGH' WHEN cvss.base_score >= 4 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
    coalesce(cvss.base_score, 0) AS cvss_score,
    coalesce(cvss.vector_string, '') AS vector_string,
    coalesce([d.value FOR d IN flatten([w.description FOR w IN cve.weaknesses])
              IF d.lang = 'en' AND starts_with(d.value, 'CWE-')], []) AS cwes,
    coalesce([m.criteria FOR m IN flatten([n.cpe_match FOR n IN flatten([c.nodes FOR c IN cve.configurations])])
              IF m.vulnerable AND m.criteria <> ''], []) AS cpes,
    coalesce([coalesce(r.url, '') FOR r IN cve.refs], []) AS ref_urls,
    iso_time(cve.published) AS published,
    iso_time(cve.last_modified) AS last_modified,
    coalesce(cve.vuln_status, 'Unknown') AS vuln_status,
    fetched_at
FROM (SELECT *, (v3 || v2)[1].cvss_data AS cvss FROM newest)
