WITH filled AS (
    SELECT doc_id, make_timestamp(epoch_us(iso_time(published))) AS moment,
        coalesce(cvss_score, (SELECT median(cvss_score) FROM advisory_store)) AS score,
        coalesce(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity), 0) AS code
    FROM advisory_store
)
SELECT doc_id, year(moment)::INT AS publish_year, month(moment)::INT AS publish_month,
    quarter(moment)::INT AS publish_quarter, (isodow(moment) - 1)::INT AS publish_day_of_week,
    floor((epoch(TIMESTAMP '2026-01-01') - epoch(moment)) / 86400)::INT AS days_since_publication,
    if(days_since_publication <= 30, 1, 0) AS is_recent,
    score AS cvss_score, score * score AS cvss_squared,
    CASE WHEN score <= 0 THEN NULL WHEN score <= 3.9 THEN 'Low' WHEN score <= 6.9 THEN 'Medium'
         WHEN score <= 8.9 THEN 'High' WHEN score <= 10 THEN 'Critical' END AS cvss_category,
    if(score >= 7, 1, 0) AS is_high_cvss, if(score >= 9, 1, 0) AS is_critical_cvss,
    code AS severity_encoded, greatest(code - 1, 0) AS risk_level, if(code >= 3 OR score >= 7, 1, 0) AS is_vulnerable
FROM filled
