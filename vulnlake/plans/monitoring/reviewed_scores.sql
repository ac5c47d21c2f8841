-- Each reviewed and scored chunk once.
SELECT model, p_code, reviewed_label <> 'SAFE' AS positive
FROM (SELECT DISTINCT * FROM model_scores)
WHERE reviewed_label IS NOT NULL AND p_code IS NOT NULL
