WITH shape AS (
    SELECT min(cvss_score) AS lo, max(cvss_score) - lo AS r, stddev_samp(cvss_score) * pow(count(*), -0.2) AS h,
        list(cvss_score) AS scores
    FROM advisory_store
    WHERE cvss_score IS NOT NULL
    HAVING r > 0
), curve AS (
    SELECT point, x, list_avg([exp(-0.5 * pow((x - s) / h, 2)) FOR s IN scores]) / (h * sqrt(2 * pi())) AS height
    FROM (SELECT *, lo - r / 2 + 2 * r * point / 999 AS x FROM (SELECT *, unnest(range(1000)) AS point FROM shape))
)
SELECT point::INT AS point, x, if(height < 1e-12, 0, height) AS density FROM curve
