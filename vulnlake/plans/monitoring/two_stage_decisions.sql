WITH flagged AS (SELECT DISTINCT * FROM model_scores WHERE p_code >= 0.7), tops AS (
    SELECT * FROM (SELECT score_id, unnest(class_probs, recursive := true) FROM flagged)
    WHERE label <> 'SAFE' AND p IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY p DESC, label) = 1
)
SELECT score_id, if(p > 0.5, label, 'CWE-Unknown') AS cwe_id,
    CASE WHEN cwe_id IN ('CWE-89', 'CWE-78', 'CWE-94', 'CWE-502') THEN 'CRITICAL'
         WHEN cwe_id IN ('CWE-79', 'CWE-22', 'CWE-798', 'CWE-611') THEN 'HIGH'
         WHEN cwe_id IN ('CWE-327', 'CWE-352') THEN 'MEDIUM' ELSE 'LOW' END AS severity,
    if(p > 0.4, label, 'CWE-Unknown') AS lenient_cwe_id, if(p > 0.4, (p_code + p) / 2, p_code) AS lenient_confidence
FROM flagged LEFT JOIN tops USING (score_id)
