-- uses: main_feature_values
SELECT doc_id,
    max(scaled) FILTER (feature = 'desc_length') AS desc_length,
    max(scaled) FILTER (feature = 'desc_word_count') AS desc_word_count,
    max(scaled) FILTER (feature = 'urgency_score') AS urgency_score,
    max(scaled) FILTER (feature = 'publish_year') AS publish_year,
    max(scaled) FILTER (feature = 'days_since_publication') AS days_since_publication,
    max(scaled) FILTER (feature = 'cvss_score') AS cvss_score,
    max(scaled) FILTER (feature = 'severity_encoded') AS severity_encoded,
    max(scaled) FILTER (feature = 'cwe_count') AS cwe_count
FROM (
    SELECT doc_id, feature, coalesce((v - avg(v) OVER same) / nullif(stddev_pop(v) OVER same, 0), 0) AS scaled
    FROM (SELECT *, coalesce(filled, 0) AS v FROM main_feature_values)
    WINDOW same AS (PARTITION BY feature)
)
GROUP BY doc_id
