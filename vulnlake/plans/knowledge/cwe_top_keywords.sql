SELECT cwe_id, word, (row_number() OVER (PARTITION BY cwe_id ORDER BY count(*) DESC, word))::INT AS place,
    count(*) AS occurrences
FROM (
    SELECT ([c FOR c IN cwes IF starts_with(c, 'CWE-')])[1] AS cwe_id,
        unnest(regexp_extract_all(lower(description), '[\pL\pN_]+')) AS word
    FROM advisory_store
)
WHERE cwe_id IS NOT NULL AND regexp_full_match(word, '[a-z]{4,}')
    AND word NOT IN ('that', 'this', 'with', 'from', 'have', 'been', 'allows', 'could', 'would', 'through')
GROUP BY cwe_id, word
QUALIFY place <= 15
