-- uses: advisories_with_overall
SELECT source, level AS severity, place::INT AS place, advisories,
    coalesce(100 * advisories / nullif(sum(advisories) OVER (PARTITION BY source), 0), 0) AS "percent", source_total
FROM (
    SELECT source, level, place, count(*) FILTER (upper(severity) = level) AS advisories, count(*) AS source_total
    FROM (
        SELECT *, unnest(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL', 'UNKNOWN']) AS level, unnest(range(1, 6)) AS place
        FROM advisories_with_overall
    )
    GROUP BY ALL
)
