-- One row per advisory and main numeric feature; missing scores are filled in `filled` but not in `stored`.
-- uses: advisory_text_features, advisory_risk_features, advisory_cwe_features
SELECT doc_id, feature, filled, if(feature = 'cvss_score', stored_score, filled) AS stored
FROM (
    SELECT doc_id, s.cvss_score AS stored_score,
        unnest(['desc_length', 'desc_word_count', 'urgency_score', 'publish_year', 'days_since_publication',
                'cvss_score', 'severity_encoded', 'cwe_count']) AS feature,
        unnest([desc_length, desc_word_count, urgency_score, publish_year, days_since_publication,
                r.cvss_score, severity_encoded, cwe_count]) AS filled
    FROM advisory_store s
    JOIN advisory_text_features USING (doc_id)
    JOIN advisory_risk_features r USING (doc_id)
    JOIN advisory_cwe_features USING (doc_id)
)
