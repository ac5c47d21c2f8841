-- uses: main_feature_values
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.stored + b.stored) AS pairs,
    nullif(corr(a.stored, b.stored), 'NaN'::DOUBLE) AS correlation
FROM main_feature_values a JOIN main_feature_values b USING (doc_id)
GROUP BY ALL
