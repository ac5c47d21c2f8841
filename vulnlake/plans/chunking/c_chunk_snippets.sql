-- uses: c_chunks
WITH first_code AS (
    SELECT *, coalesce(list_position([trimmed(line) <> '' AND NOT regexp_matches(trimmed(line), '^(//|/\*|\*|#include)')
                                      FOR line IN lines], true), 1) AS s
    FROM (SELECT *, string_split(code, chr(10)) AS lines FROM c_chunks)
), first_statement AS (
    SELECT *, ([n FOR n IN range(s, len(lines) + 1)
                IF regexp_matches(lines[n], '[=({]|malloc|free|memcpy|strcpy|printf|scanf|if|for|while')])[1] AS k
    FROM first_code
), excerpts AS (
    SELECT *, CASE WHEN k IS NULL THEN s WHEN k = 1 THEN 1 ELSE k - 1 END AS top,
        array_to_string(lines[top:top + 14], chr(10)) AS excerpt
    FROM first_statement
)
SELECT file_id, chunk_index, (line_start + top - 1)::INT AS snippet_line,
    if(length(excerpt) > 300, left(excerpt, 300) || '...', excerpt) AS snippet
FROM excerpts
