-- uses: web_windows
SELECT file_id, line_start, CASE
    WHEN length(trimmed(code)) < 10 THEN 'short'
    WHEN regexp_full_match(code, '[\s\v}]*') THEN 'braces'
    WHEN regexp_matches(code,
        '@Configuration|@Bean\s+public|@EnableJpaRepositories|@ComponentScan|@SpringBootApplication') THEN 'config'
    WHEN regexp_matches(code, '@Entity|@Table|@Id\s+@GeneratedValue|@Data\s+@Builder') THEN 'entity'
    WHEN contains(code, 'model.addAttribute') AND NOT regexp_matches(code, '(?i)innerhtml|eval\(|exec\(')
        THEN 'template'
    WHEN regexp_matches(code,
        '(^|\n)\s*(public\s+\w+\s+get\w+\(\)\s*\{\s*return\s+\w+;\s*\}|return\s+"[\w-]+";|\})\s*(\n|$)') THEN 'simple'
    WHEN regexp_matches(code, '(?i)(select|insert|update|delete|drop)\s+.*\+\s*\w|=\s*["''].*["''].*\+')
        OR regexp_matches(code, '(?i)executeQuery\(["''].*\+|createStatement\(\).*executeQuery\(') THEN 'sql'
    WHEN regexp_matches(code, 'ProcessBuilder.*\+|exec\(["''].*\+') THEN 'command'
    ELSE 'undecided' END AS verdict,
    MAP {'sql': 'CWE-89', 'command': 'CWE-78'}[verdict] AS cwe_id
FROM web_windows
WHERE line_start % 30 = 1
