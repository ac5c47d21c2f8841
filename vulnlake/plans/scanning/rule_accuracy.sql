-- uses: snippet_weakness_labels
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
FROM (
    SELECT rule AS cwe_id,
        count(*) FILTER (label = rule AND list_contains(cwes, rule)) AS tp,
        count(*) FILTER (label <> rule AND list_contains(cwes, rule)) AS fp,
        count(*) FILTER (label = rule AND NOT list_contains(cwes, rule)) AS fn,
        count(*) FILTER (label <> rule AND NOT list_contains(cwes, rule)) AS tn
    FROM (
        SELECT cwe_id AS label, cwes,
            unnest(['CWE-89', 'CWE-78', 'CWE-79', 'CWE-22', 'CWE-798', 'CWE-502', 'CWE-611']) AS rule
        FROM code_samples JOIN snippet_weakness_labels USING (sample_id)
    )
    GROUP BY rule
)
