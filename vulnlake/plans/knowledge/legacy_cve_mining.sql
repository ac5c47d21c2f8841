WITH files AS (
    SELECT regexp_extract(file_path, '([^/]*)\.json$', 1) AS cve_id, file_id, collected_at,
        CASE WHEN json_valid(body) THEN body END AS body
    FROM cve_files
    WHERE starts_with(file_path, 'legacy/') AND ends_with(file_path, '.json')
), newest AS (
    SELECT cve_id, file_id, from_json(body -> '$.cve', '{
        "problemtype": {"problemtype_data": [{"description": [{"value": "VARCHAR"}]}]},
        "description": {"description_data": [{"lang": "VARCHAR", "value": "VARCHAR"}]},
        "references": {"reference_data": [{"url": "VARCHAR"}]}}') AS cve
    FROM files
    WHERE json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY collected_at DESC, file_id DESC) = 1
)
SELECT cve_id, file_id, cwes[1] AS primary_cwe, cwes,
    coalesce(([d.value FOR d IN cve.description.description_data IF d.lang = 'en'])[1], '') AS description,
    coalesce([r.url FOR r IN cve."references".reference_data IF regexp_matches(r.url, 'github\.com|commit|patch')], [])
        AS patch_urls
FROM (
    SELECT *, [d.value FOR d IN flatten([p.description FOR p IN cve.problemtype.problemtype_data])
               IF starts_with(d.value, 'CWE-')] AS cwes
    FROM newest
)
WHERE len(cwes) > 0
