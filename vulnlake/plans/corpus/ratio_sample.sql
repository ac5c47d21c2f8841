SELECT *, count(*) OVER (PARTITION BY label) AS label_rows
FROM (
    SELECT sample_id, cwe_id AS label
    FROM code_samples
    WHERE cwe_id IS NOT NULL
    QUALIFY cwe_id <> 'SAFE'
        OR row_number() OVER (PARTITION BY cwe_id ORDER BY sample_id) <= 3 * count(*) FILTER (cwe_id <> 'SAFE') OVER ()
)
QUALIFY label_rows >= 5
