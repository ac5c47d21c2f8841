-- uses: reviewed_scores
SELECT DISTINCT model, p_code AS threshold,
    count(*) FILTER (positive) OVER at_or_above AS tp,
    count(*) FILTER (NOT positive) OVER at_or_above AS fp,
    tp / nullif(count(*) FILTER (positive) OVER (PARTITION BY model), 0) AS recall,
    fp / nullif(count(*) FILTER (NOT positive) OVER (PARTITION BY model), 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision"
FROM reviewed_scores
WINDOW at_or_above AS (PARTITION BY model ORDER BY p_code DESC)
