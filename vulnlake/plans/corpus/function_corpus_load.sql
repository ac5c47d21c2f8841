SELECT line_id, code,
    if(vulnerable, 'CWE-' || coalesce(nullif(regexp_extract(record ->> 'cwe', '[0-9]+'), ''), 'Unknown'), 'SAFE')
        AS label,
    coalesce(record ->> 'project', '') AS project, vulnerable
FROM (
    SELECT *, record ->> 'func' AS code, coalesce(try_cast(record ->> 'target' AS DOUBLE) = 1, false) AS vulnerable
    FROM (SELECT line_id, CASE WHEN json_valid(line) THEN line END AS record FROM function_lines)
)
WHERE length(code) >= 50
