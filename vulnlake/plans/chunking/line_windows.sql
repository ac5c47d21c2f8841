-- uses: file_texts
SELECT file_id, s::INT AS line_start, least(s + 29, len(lines))::INT AS line_end,
    array_to_string(lines[s:s + 29], chr(10)) AS code
FROM (SELECT file_id, lines, unnest(range(1, len(lines) + 1, 15)) AS s FROM file_texts)
WHERE regexp_matches(code, '[^\s\v]')
