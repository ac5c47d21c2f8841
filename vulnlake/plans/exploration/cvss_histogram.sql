WITH bounds AS (
    SELECT min(cvss_score) - if(min(cvss_score) = max(cvss_score), 0.5, 0) AS lo,
        max(cvss_score) + if(min(cvss_score) = max(cvss_score), 0.5, 0) AS hi
    FROM advisory_store
    HAVING count(cvss_score) > 0
)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 30 AS bin_start, lo + (bin + 1) * (hi - lo) / 30 AS bin_end,
    count(cvss_score) AS advisories
FROM (SELECT *, unnest(range(30)) AS bin FROM bounds)
LEFT JOIN advisory_store ON cvss_score IS NOT NULL AND least(floor((30 * (cvss_score - lo)) / (hi - lo)), 29) = bin
GROUP BY ALL
