SELECT ghsa_id, fetch_id, cve_id, summary, description,
    coalesce(upper(severity), 'UNKNOWN') AS severity,
    cvss.score AS cvss_score,
    cvss.vector_string AS cvss_vector,
    coalesce([c.cwe_id FOR c IN cwes IF c.cwe_id <> ''], []) AS cwes,
    coalesce([{
        'ecosystem': coalesce(v.package.ecosystem, ''),
        'name': coalesce(v.package.name, ''),
        'vulnerable_versions': coalesce(v.vulnerable_version_range, ''),
        'patched_versions': coalesce(v.patched_versions, ''),
        'first_patched': coalesce(v.first_patched_version, '')
    } FOR v IN vulnerabilities], []) AS packages,
    coalesce([coalesce(r.url, '') FOR r IN refs], []) AS ref_urls,
    iso_time(published_at) AS published,
    iso_time(updated_at) AS updated,
    iso_time(withdrawn_at) AS withdrawn,
    fetched_at
FROM ghsa_feed
WHERE ghsa_id <> ''
QUALIFY row_number() OVER (PARTITION BY ghsa_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
