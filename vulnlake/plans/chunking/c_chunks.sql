-- uses: file_texts
WITH files AS (
    SELECT file_id, lines,
        regexp_extract_all(text,
            '(?:void|int|char|float|double|struct|static|extern)\s+\*?\w+\s*\([^)]*\)\s*\{[^}]*\}') AS functions,
        regexp_split_to_array(text,
            '(?:void|int|char|float|double|struct|static|extern)\s+\*?\w+\s*\([^)]*\)\s*\{[^}]*\}') AS gaps,
        coalesce(([n - 2 FOR n IN range(7, 31) IF regexp_matches(lines[n], '(?i)int main|void |struct |#include')])[1],
            1) AS first_line
    FROM file_texts
    WHERE regexp_matches(file_path, '\.(c|cpp|cc|h)$') AND text IS NOT NULL
), chunks AS (
    SELECT file_id, n - 1 AS chunk_index, 'function' AS kind, functions[n] AS code,
        len(string_split(array_to_string(gaps[1:n] || functions[1:n - 1], ''), chr(10))) AS line_start
    FROM (SELECT *, generate_subscripts(functions, 1) AS n FROM files WHERE len(functions) > 3)
    UNION ALL
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY s) - 1, 'window',
        array_to_string(lines[s:s + 69], chr(10)) AS code, s
    FROM (SELECT *, unnest(range(first_line, len(lines) + 1, 50)) AS s FROM files WHERE len(functions) <= 3)
    WHERE length(trimmed(code)) > 100
)
SELECT file_id, chunk_index::INT AS chunk_index, kind, line_start::INT AS line_start,
    (line_start + len(string_split(code, chr(10))) - 1)::INT AS line_end, code
FROM chunks
WHERE length(trimmed(code)) >= 50
