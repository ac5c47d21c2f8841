-- uses: advisories_with_overall
WITH quartiles AS (
    SELECT source, quantile_cont(cvss_score, 0.25) AS q1, quantile_cont(cvss_score, 0.5) AS median,
        quantile_cont(cvss_score, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
    FROM advisories_with_overall
    GROUP BY source
)
SELECT source, count(*) AS scored, q1, median, q3,
    min(cvss_score) FILTER (cvss_score >= low_fence) AS whisker_low,
    max(cvss_score) FILTER (cvss_score <= high_fence) AS whisker_high,
    count(*) FILTER (cvss_score < low_fence) AS outliers_low,
    count(*) FILTER (cvss_score > high_fence) AS outliers_high
FROM advisories_with_overall JOIN quartiles USING (source)
WHERE cvss_score IS NOT NULL
GROUP BY source, q1, median, q3
