-- uses: reviewed_scores
WITH counts AS (
    SELECT model, count(*) FILTER (positive AND p_code >= 0.5) AS tp,
        count(*) FILTER (NOT positive AND p_code >= 0.5) AS fp,
        count(*) FILTER (positive AND p_code < 0.5) AS fn,
        count(*) FILTER (NOT positive AND p_code < 0.5) AS tn,
        sum(mid_rank) FILTER (positive) AS rank_sum
    FROM (
        SELECT *, rank() OVER (PARTITION BY model ORDER BY p_code)
            + (count(*) OVER (PARTITION BY model, p_code) - 1) / 2
            AS mid_rank
        FROM reviewed_scores
    )
    GROUP BY model
)
SELECT model, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0), 0) AS kappa,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
    (row_number() OVER (ORDER BY f1 DESC, model))::INT AS f1_rank
FROM counts
