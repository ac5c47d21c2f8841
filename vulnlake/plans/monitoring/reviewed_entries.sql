-- The usable class probabilities of each reviewed chunk.
SELECT * FROM (SELECT score_id, model, reviewed_label, unnest(class_probs, recursive := true) FROM model_scores)
WHERE reviewed_label IS NOT NULL AND label IS NOT NULL AND p IS NOT NULL
