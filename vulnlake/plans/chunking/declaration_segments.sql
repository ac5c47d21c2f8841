-- uses: file_lines
WITH marked AS (
    SELECT *, sum((line_no = 1 OR regexp_matches(line,
        '^\s*((def|function|public|private|protected|class)\s|const\s+\w+\s*=\s*\('
        || '|(get|post)\s+[''"]|app\.(get|post|put))'
    ))::INT) OVER (PARTITION BY file_id ORDER BY line_no) AS segment
    FROM file_lines
    WHERE regexp_matches(file_path, '\.(py|js|java|php|rb|go)$')
), kinds AS (
    SELECT file_id, if(count(*) > 2 AND max(size) <= 20, 'segment', 'window') AS kind
    FROM (SELECT file_id, segment, count(*) AS size FROM marked GROUP BY ALL)
    GROUP BY file_id
)
SELECT file_id, min(line_no) AS line_start, max(line_no) AS line_end, kind,
    string_agg(line, chr(10) ORDER BY line_no) AS code
FROM marked JOIN kinds USING (file_id)
GROUP BY file_id, kind, if(kind = 'segment', segment, (line_no - 1) // 8)
HAVING kind = 'segment' OR trimmed(code) <> ''
