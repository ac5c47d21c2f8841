-- uses: file_texts
SELECT file_id, repo, file_path, regexp_extract(file_path, '\.\w+$') AS extension, status, text,
    length(text)::INT AS chars, len(lines)::INT AS line_count
FROM file_texts
WHERE regexp_matches(file_path, '\.(py|js|java|php|rb|go|txt|md)$')
    AND NOT regexp_matches(file_path, 'venv|node_modules|__pycache__|\.git')
