-- uses: function_corpus_load
WITH candidates AS (
    SELECT *, row_number() OVER (PARTITION BY vulnerable ORDER BY origin, origin_id) AS class_position
    FROM (
        SELECT 'functions' AS origin, line_id AS origin_id, code, label, vulnerable FROM function_corpus_load
        UNION ALL
        SELECT 'summaries', record_id, summary, coalesce(nullif(regexp_extract(cwe_id, 'CWE-\d+'), ''), 'CWE-Unknown'),
            true
        FROM fix_records
        WHERE length(summary) > 100
    )
)
SELECT *, count(*) OVER (PARTITION BY label) AS label_rows
FROM candidates
WHERE class_position <= (SELECT least(count(*) FILTER (vulnerable), count(*) FILTER (NOT vulnerable)) FROM candidates)
