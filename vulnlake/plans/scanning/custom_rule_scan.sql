-- uses: file_lines
WITH valid_rules AS MATERIALIZED (
    SELECT *, if(ignore_case, '(?i)', '') || regex AS pattern
    FROM scan_rules
    WHERE coalesce(enabled, true) AND try(regexp_matches('', regex)) IS NOT NULL
), hits AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT line FROM file_lines) JOIN valid_rules ON regexp_matches(line, pattern)
    WHERE coalesce(unless_text, '') = '' OR NOT contains(line, unless_text)
)
SELECT file_id, line_no, rule_id, repo, cwe_id, coalesce(severity, 'MEDIUM') AS severity
FROM file_lines JOIN hits USING (line) LEFT JOIN cwe_catalog USING (cwe_id)
WHERE coalesce(len(extensions), 0) = 0 OR list_bool_or([ends_with(file_path, e) FOR e IN extensions])
