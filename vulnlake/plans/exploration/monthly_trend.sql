SELECT date_trunc('month', make_timestamp(epoch_us(moment)))::DATE AS month, count(*) AS advisories,
    count(*) FILTER (source = 'CVE') AS cve_rows,
    count(*) FILTER (source = 'NVD') AS nvd_rows,
    count(*) FILTER (source = 'GitHub') AS github_rows
FROM (SELECT source, iso_time(published) AS moment FROM advisory_store)
WHERE moment IS NOT NULL
GROUP BY ALL
