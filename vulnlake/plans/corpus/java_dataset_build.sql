-- uses: file_texts
WITH labelled AS (
    SELECT file_id, lines, CASE
        WHEN regexp_matches(text, '(?i)(select|insert|update|delete).*\+.*search')
            OR regexp_matches(text, '(?i)createstatement') AND regexp_matches(text, '(?i)executequery') THEN 'CWE-89'
        WHEN regexp_matches(text, '(?i)runtime\.getruntime\(\)\.exec.*\+') THEN 'CWE-78'
        WHEN regexp_matches(text, '(?i)(file|path).*\+.*request') THEN 'CWE-22'
        WHEN regexp_matches(text, '(?i)innerhtml')
            OR regexp_matches(text, '(?i)eval\(') AND regexp_matches(text, '(?i)request') THEN 'CWE-79'
        WHEN regexp_matches(text, '(?i)password\s*=\s*["''][a-z0-9]{8,}["'']') THEN 'CWE-798'
        WHEN regexp_matches(text, '(?i)readobject|unserialize') THEN 'CWE-502'
        ELSE 'SAFE' END AS label
    FROM file_texts
    WHERE ends_with(file_path, '.java')
)
SELECT file_id, s::INT AS line_start, least(s + 59, len(lines))::INT AS line_end, label,
    array_to_string(lines[s:s + 59], chr(10)) AS code
FROM (SELECT *, unnest(range(1, len(lines) + 1, 40)) AS s FROM labelled)
WHERE length(trimmed(code)) > 50
QUALIFY label <> 'SAFE'
    OR row_number() OVER (PARTITION BY label ORDER BY file_id, s) <= count(*) FILTER (label <> 'SAFE') OVER ()
