-- uses: reviewed_entries, reviewed_predictions, model_classes
WITH scored AS (
    SELECT model, label, true_label = label AS actual, predicted_label = label AS predicted, coalesce(p, 0) AS p
    FROM reviewed_predictions
    JOIN model_classes USING (model)
    LEFT JOIN (SELECT score_id, label, max(p) AS p FROM reviewed_entries GROUP BY ALL) USING (score_id, label)
), per_class AS (
    SELECT model, 'class' AS kind, label, count(*) FILTER (actual) AS support,
        coalesce(count(*) FILTER (actual AND predicted) / nullif(count(*) FILTER (predicted), 0), 0) AS "precision",
        coalesce(count(*) FILTER (actual AND predicted) / nullif(support, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        (sum(mid_rank) FILTER (actual) - support * (support + 1) / 2) / nullif(support * (count(*) - support), 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model, label ORDER BY p)
            + (count(*) OVER (PARTITION BY model, label, p) - 1) / 2 AS mid_rank
        FROM scored
    )
    GROUP BY model, label
)
SELECT * FROM per_class
UNION ALL
SELECT model, 'macro', '', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1), avg(auc)
FROM per_class GROUP BY model
UNION ALL
SELECT model, 'weighted', '', sum(support)::BIGINT, sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
    sum(auc * support) / sum(support) FILTER (auc IS NOT NULL)
FROM per_class GROUP BY model
