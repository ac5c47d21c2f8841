-- uses: web_windows, window_noise_filter
SELECT file_id, line_start, CASE
    WHEN reason <> 'keep' THEN 'noise'
    WHEN regexp_matches(code, '(?i)(select|insert|update|delete|drop)\s+.*\+\s*\w')
        OR regexp_matches(code, '(?i)=\s*["''][^"'']*["''].*\+')
        OR regexp_matches(code, '(?i)executeQuery\s*\(["''][^"'']*\+')
        OR regexp_matches(code, '(?i)createStatement\(\).*executeQuery')
        OR regexp_matches(code, '(?i)query.*=.*\+.*(getParameter|request\.)') THEN 'sql'
    WHEN regexp_matches(code, '(?i)(exec|system)\s*\([^)]*\+')
        OR regexp_matches(code, '(?i)(ProcessBuilder|subprocess\.call|os\.system).*\+') THEN 'command'
    WHEN regexp_matches(code, '(?i)(File|Path).*\+.*request|readFile.*\+.*getParameter|\.\.') THEN 'path'
    WHEN (regexp_matches(code, '(?i)password\s*=\s*["''][^"'']{8,}["'']')
        OR regexp_matches(code, '(?i)api[_-]?key\s*=\s*["''][a-z0-9]{20,}["'']')
        OR regexp_matches(code, '(?i)secret\s*=\s*["''][a-z0-9]{16,}["'']')
        OR regexp_matches(code, '(?i)token\s*=\s*["''][a-z0-9]{32,}["'']')
        OR regexp_matches(code, '(?i)AWS_SECRET_ACCESS_KEY'))
        AND NOT regexp_matches(code, '(?i)// example|# example') THEN 'credentials'
    ELSE 'undecided' END AS verdict,
    MAP {'sql': 'CWE-89', 'command': 'CWE-78', 'path': 'CWE-22', 'credentials': 'CWE-798'}[verdict] AS cwe_id,
    MAP {'sql': 0.95, 'command': 0.95, 'path': 0.9, 'credentials': 0.85}[verdict]::DOUBLE AS confidence
FROM web_windows JOIN window_noise_filter USING (file_id, line_start)
