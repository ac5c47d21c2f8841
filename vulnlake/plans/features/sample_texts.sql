-- Every snippet, missing code as '', beside its lower-cased form and its size.
SELECT sample_id, cwe_id, coalesce(code, '') AS text, lower(text) AS lowered, length(text)::INT AS chars,
    len(string_split(text, chr(10)))::INT AS lines, len(regexp_extract_all(text, '[^\s\v]+'))::INT AS words
FROM code_samples
