-- uses: reviewed_predictions, model_classes
SELECT t.model, t.label AS true_label, p.label AS predicted_label, count(score_id) AS chunks
FROM model_classes t
JOIN model_classes p ON p.model = t.model
LEFT JOIN reviewed_predictions r ON r.model = t.model AND r.true_label = t.label AND r.predicted_label = p.label
GROUP BY t.model, t.label, p.label
