-- Every line of every readable file.
-- uses: file_texts
SELECT file_id, repo, file_path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM file_texts
