-- The classes that each model predicted or should have predicted.
-- uses: reviewed_predictions
SELECT model, true_label AS label FROM reviewed_predictions
UNION
SELECT model, predicted_label FROM reviewed_predictions
