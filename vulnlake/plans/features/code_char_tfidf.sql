WITH documents AS (
    SELECT sample_id, regexp_replace(lower(coalesce(code, '')), '[\s\v]{2,}', ' ', 'g') AS text FROM code_samples
), occurrences AS (
    SELECT sample_id,
        unnest(flatten([[substring(text, i, n) FOR i IN range(1, length(text) - n + 2)] FOR n IN [2, 3, 4, 5]])) AS term
    FROM documents
), vocabulary AS (
    SELECT term, count(DISTINCT sample_id) AS df, ln((1 + (SELECT count(*) FROM documents)) / (1 + df)) + 1 AS idf
    FROM occurrences
    GROUP BY term
    HAVING df BETWEEN 2 AND 0.95 * (SELECT count(*) FROM documents)
    ORDER BY count(*) DESC, term
    LIMIT 5000
)
SELECT sample_id, term, tf::INT AS tf, df,
    tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY sample_id)) AS weight
FROM (SELECT sample_id, term, count(*) AS tf FROM occurrences GROUP BY ALL) JOIN vocabulary USING (term)
