-- uses: distinct_findings
WITH named AS (
    SELECT repo, count(*) OVER (PARTITION BY repo) AS total,
        list_distinct([cwe_id] || coalesce(probable_cwes, [])) AS classes
    FROM distinct_findings
)
SELECT repo, cwe, coalesce(name, 'Unknown') AS name, count(*) AS findings, 100 * count(*) / total AS "percent",
    (row_number() OVER (PARTITION BY repo ORDER BY count(*) DESC, cwe))::INT AS place
FROM (SELECT repo, total, unnest(if(len(classes) > 0, classes, ['CWE-Unknown'])) AS cwe FROM named)
LEFT JOIN cwe_catalog ON cwe_id = cwe
GROUP BY repo, cwe, name, total
