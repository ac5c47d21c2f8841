-- The half-overlapping 30-line windows of web code.
-- uses: line_windows
SELECT * FROM line_windows
WHERE file_id IN (SELECT file_id FROM source_files WHERE regexp_matches(file_path, '\.(py|js|java|php)$'))
