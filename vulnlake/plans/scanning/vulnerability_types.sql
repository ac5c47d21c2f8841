-- uses: code_flag_features, sample_texts
SELECT sample_id, kind[1] AS vuln_type, kind[2] AS cwe_id, alt_type
FROM (
    SELECT sample_id, CASE
        WHEN has_sql_keywords + has_string_concat = 2 THEN ['SQL Injection', 'CWE-89']
        WHEN has_exec_eval = 1 THEN ['Command/Code Injection', 'CWE-78']
        WHEN has_system_call = 1 THEN ['Command Injection', 'CWE-78']
        WHEN has_pickle = 1 THEN ['Insecure Deserialization', 'CWE-502']
        WHEN has_password + has_hardcoded_string = 2 THEN ['Hard-coded Secrets', 'CWE-798']
        WHEN regexp_matches(lowered, 'md5|sha1') THEN ['Weak Cryptography', 'CWE-327']
        WHEN has_path_traversal = 1 THEN ['Path Traversal', 'CWE-22']
        WHEN regexp_matches(lowered, 'xss|innerhtml') THEN ['Cross-Site Scripting (XSS)', 'CWE-79']
        ELSE ['Potential Vulnerability', 'CWE-Unknown'] END AS kind, CASE
        WHEN has_sql_keywords + has_string_concat = 2 THEN 'SQL Injection'
        WHEN has_exec_eval = 1 THEN 'Command/Code Injection'
        WHEN has_system_call = 1 THEN 'OS Command Injection'
        WHEN has_pickle = 1 THEN 'Insecure Deserialization'
        WHEN regexp_matches(text, '\.\.[/\\]') THEN 'Path Traversal'
        WHEN has_password + has_hardcoded_string = 2 THEN 'Hard-coded Secrets'
        WHEN regexp_matches(lowered, 'md5|sha1') THEN 'Weak Cryptography'
        ELSE 'Potential Vulnerability' END AS alt_type
    FROM code_flag_features JOIN sample_texts USING (sample_id)
)
