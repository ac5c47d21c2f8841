-- uses: file_lines, source_tree_load
WITH hits AS (
    SELECT *, unnest(range(1, 16)) AS rule_no, unnest([
        regexp_matches(line, '(?i)execute\s*\(\s*["'']SELECT.*?\+'),
        regexp_matches(line, '(?i)\.format\s*\(.*?SELECT'),
        regexp_matches(line, '(?i)f["'']SELECT.*?\{'),
        regexp_matches(line, '(?i)os\.system\s*\([^)]*\+'),
        regexp_matches(line, '(?i)subprocess\.(call|run|Popen)\([^)]*\+'),
        regexp_matches(line, '(?i)eval\s*\('),
        regexp_matches(line, '(?i)open\s*\([^)]*\+'),
        regexp_matches(line, '\.\./'),
        regexp_matches(line, '(?i)password\s*=\s*["''][^"'']+["'']'),
        regexp_matches(line, '(?i)api_key\s*=\s*["''][^"'']+["'']'),
        regexp_matches(line, '(?i)secret\s*=\s*["''][^"'']+["'']'),
        regexp_matches(line, '(?i)pickle\.loads?\('),
        regexp_matches(line, '(?i)yaml\.load\('),
        regexp_matches(line, '(?i)md5\('),
        regexp_matches(line, '(?i)sha1\(')]) AS hit
    FROM file_lines SEMI JOIN source_tree_load USING (file_id)
), rule_groups(first_rule, last_rule, vuln_type, cwe_id, risk_level) AS (
    VALUES (1, 3, 'SQL Injection', 'CWE-89', 'CRITICAL'), (4, 6, 'Command Injection', 'CWE-78', 'CRITICAL'),
        (7, 8, 'Path Traversal', 'CWE-22', 'HIGH'), (9, 11, 'Hard-coded Secrets', 'CWE-798', 'HIGH'),
        (12, 13, 'Insecure Deserialization', 'CWE-502', 'CRITICAL'), (14, 15, 'Weak Cryptography', 'CWE-327', 'MEDIUM')
)
SELECT file_id, line_no, rule_no::INT AS rule_no, repo, file_path, vuln_type, cwe_id, risk_level,
    trimmed(line) AS code_snippet, 0.85::DOUBLE AS probability
FROM hits JOIN rule_groups ON rule_no BETWEEN first_rule AND last_rule
WHERE hit
