-- Every well-formed CVE record file.
SELECT *, coalesce(body ->> '$.cveMetadata.cveId', regexp_extract(file_path, '([^/]*)\.json$', 1)) AS cve_id
FROM (
    SELECT file_id, file_path, collected_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM cve_files
    WHERE regexp_matches(file_path, '^\d{4}/(.*/)?CVE-[^/]*\.json$')
)
WHERE json_type(body) = 'OBJECT'
