SELECT record_id, func_before AS code,
    CASE WHEN vul = '0' THEN 'SAFE' WHEN starts_with(cwe_id, 'CWE-') THEN cwe_id ELSE 'CWE-Unknown' END AS label,
    vul = '1' AS vulnerable
FROM fix_records
WHERE vul IN ('0', '1') AND length(func_before) > 50
