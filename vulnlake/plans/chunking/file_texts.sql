-- Every source file with its decoded text and its lines, both null if it is unreadable.
SELECT * EXCLUDE (content, raw_bytes),
    CASE WHEN content IS NOT NULL THEN 'ok' WHEN raw_bytes IS NOT NULL THEN 'repaired' ELSE 'unreadable' END AS status,
    regexp_replace(coalesce(content, decode(raw_bytes, 'ignore')), '\r\n?', chr(10), 'g') AS text,
    string_split(text, chr(10)) AS lines
FROM source_files
