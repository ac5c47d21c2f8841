SELECT record_id, summary AS code,
    coalesce(nullif(regexp_extract(cwe_id, 'CWE-\d+'), ''), 'CWE-Unknown') AS label,
    true AS vulnerable
FROM fix_records
WHERE length(summary) > 100
