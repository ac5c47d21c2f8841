SELECT score_id,
    CASE WHEN p_code >= 0.85 THEN p_code WHEN p_code >= 0.7 THEN p_code * 0.9 + t * 0.1 ELSE p_code * 0.7 + t * 0.3 END
        AS fused,
    fused >= 0.7 AS is_vulnerable,
    CASE WHEN p_code >= 0.9 THEN 'CRITICAL' WHEN p_code >= 0.8 THEN 'HIGH' WHEN p_code >= 0.7 THEN 'MEDIUM'
         WHEN text_class = 3 THEN 'CRITICAL' WHEN text_class = 2 THEN 'HIGH' WHEN text_class = 1 THEN 'MEDIUM'
         ELSE 'LOW' END AS severity,
    abs(p_code - t) < 0.3 AS models_agree
FROM (SELECT DISTINCT *, coalesce(p_text, 0) AS t FROM model_scores WHERE p_code IS NOT NULL)
