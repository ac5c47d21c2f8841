-- uses: web_windows
SELECT file_id, line_start, CASE
    WHEN length(trimmed(code)) < 15 THEN 'short'
    WHEN regexp_full_match(code, '[\s\v}]*') THEN 'braces'
    WHEN regexp_matches(trimmed(code), '^(import|package)\s') THEN 'imports'
    WHEN list_bool_and([regexp_matches(trimmed(line), '^(//|#|/\*|\*|$)') FOR line IN string_split(code, chr(10))])
        THEN 'comments'
    WHEN regexp_matches(code, '@Configuration|@Bean|@EnableJpa')
        AND NOT regexp_matches(code, '(if|for|while|switch)\s*\(|(?i:query|execute|select|insert)') THEN 'config'
    ELSE 'keep' END AS reason
FROM web_windows
