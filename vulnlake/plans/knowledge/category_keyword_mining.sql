WITH categories(category, pattern, examples) AS (
    VALUES ('sql', 'sql|injection', 50), ('exec', 'exec|command|eval', 50),
        ('hardcoded', 'password|credential|secret', NULL), ('crypto', 'md5|sha1|weak', 30),
        ('file', 'path|directory|traversal', 30)
)
SELECT category, doc_id, row_number() OVER (PARTITION BY category ORDER BY doc_id) AS place, cwe_id,
    left(lower(description), 200) AS excerpt, count(*) OVER (PARTITION BY category) AS category_rows
FROM (SELECT *, ([c FOR c IN cwes IF c <> ''])[1] AS cwe_id FROM advisory_store WHERE source = 'CVE')
JOIN categories ON regexp_matches(lower(description), pattern)
WHERE cwe_id IS NOT NULL
QUALIFY examples IS NULL OR place <= examples
