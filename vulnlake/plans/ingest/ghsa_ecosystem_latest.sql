-- uses: ghsa_ingest
SELECT ecosystem, ghsa_id,
    (row_number() OVER (PARTITION BY ecosystem ORDER BY published DESC NULLS LAST, ghsa_id))::INT AS place,
    published, severity, package_names
FROM (
    SELECT *, list_sort(list_distinct([p.name FOR p IN packages IF p.ecosystem = ecosystem])) AS package_names
    FROM (SELECT *, unnest(['npm', 'pip', 'maven', 'composer', 'nuget']) AS ecosystem FROM ghsa_ingest)
)
WHERE len(package_names) > 0
QUALIFY place <= 200
