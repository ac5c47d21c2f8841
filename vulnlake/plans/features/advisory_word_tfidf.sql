-- uses: advisory_texts
WITH documents AS (
    SELECT doc_id, [w FOR w IN regexp_extract_all(lower(text), '[\pL\pN_]{2,}')
                    IF w NOT IN ('an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'has', 'in', 'is', 'it',
                                 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'which', 'with')] AS words
    FROM advisory_texts
), occurrences AS (
    SELECT doc_id, unnest(flatten([[array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]
                                   FOR n IN [1, 2, 3]])) AS term
    FROM documents
), vocabulary AS (
    SELECT term, count(DISTINCT doc_id) AS df, ln((1 + (SELECT count(*) FROM documents)) / (1 + df)) + 1 AS idf
    FROM occurrences
    GROUP BY term
    HAVING df BETWEEN 2 AND 0.95 * (SELECT count(*) FROM documents)
    ORDER BY count(*) DESC, term
    LIMIT 5000
)
SELECT doc_id, term, tf::INT AS tf, df, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY doc_id)) AS weight
FROM (SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL) JOIN vocabulary USING (term)
