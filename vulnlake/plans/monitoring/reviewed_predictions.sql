-- Each reviewed chunk with its most probable class.
-- uses: reviewed_entries
SELECT score_id, model, reviewed_label AS true_label, first(label ORDER BY p DESC, label) AS predicted_label
FROM reviewed_entries
GROUP BY score_id, model, reviewed_label
