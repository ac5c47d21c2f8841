SELECT doc_id, cwe_id, list_sort(list(DISTINCT keyword)) AS keywords_hit, left(lower(description), 200) AS excerpt,
    coalesce(list_contains(cwes, cwe_id), false) AS declared
FROM advisory_store
JOIN (SELECT cwe_id, lower(unnest(keywords)) AS keyword FROM cwe_catalog)
    ON keyword <> '' AND contains(lower(description), keyword)
GROUP BY ALL
