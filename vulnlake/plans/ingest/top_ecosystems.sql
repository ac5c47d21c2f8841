-- uses: ghsa_ingest
SELECT p.ecosystem AS ecosystem, (row_number() OVER (ORDER BY count(*) DESC, p.ecosystem))::INT AS place,
    count(*) AS affected_packages, count(DISTINCT ghsa_id) AS advisories, count(DISTINCT p.name) AS distinct_packages
FROM (SELECT ghsa_id, unnest(packages) AS p FROM ghsa_ingest)
GROUP BY p.ecosystem
QUALIFY place <= 10
