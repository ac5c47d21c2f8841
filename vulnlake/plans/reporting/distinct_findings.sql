-- Each finding once, with its level, score and weakness in one spelling.
SELECT *, upper(coalesce(severity, risk_level)) AS given_level,
    if(given_level IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW'), given_level, 'UNKNOWN') AS level,
    coalesce(probability, confidence) AS score,
    coalesce(cwe_id, ([c FOR c IN probable_cwes IF c IS NOT NULL])[1], 'CWE-Unknown') AS cwe
FROM (SELECT DISTINCT * FROM scan_findings)
