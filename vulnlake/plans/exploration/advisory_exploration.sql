-- uses: advisories_with_overall
SELECT source, count(*) AS advisories, count(DISTINCT if(cve_id <> '', cve_id, advisory_id)) AS unique_ids,
    min(iso_time(published)) AS earliest,
    max(iso_time(published)) AS latest,
    count(cvss_score) AS scored, avg(cvss_score) AS mean_score, median(cvss_score) AS median_score,
    stddev_samp(cvss_score) AS std_score, min(cvss_score) AS min_score, max(cvss_score) AS max_score,
    count(*) FILTER (cvss_score > 0 AND cvss_score <= 3.9) AS low,
    count(*) FILTER (cvss_score > 3.9 AND cvss_score <= 6.9) AS medium,
    count(*) FILTER (cvss_score > 6.9 AND cvss_score <= 8.9) AS high,
    count(*) FILTER (cvss_score > 8.9 AND cvss_score <= 10) AS critical
FROM advisories_with_overall
GROUP BY source
