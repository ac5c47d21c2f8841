-- uses: cwe_knowledge_base
SELECT keyword, list_sort(list(DISTINCT name)) AS names
FROM (SELECT name, unnest(keywords) AS keyword FROM cwe_knowledge_base)
GROUP BY keyword
