-- uses: top_cwes
SELECT doc_id, len(named)::INT AS cwe_count, (len(named) > 0)::INT AS has_cwe,
    list_has_any(named, ['CWE-79', 'CWE-89', 'CWE-20', 'CWE-78', 'CWE-22', 'CWE-352', 'CWE-434', 'CWE-798', 'CWE-94',
                         'CWE-287'])::INT AS has_dangerous_cwe,
    [list_contains(named, c)::INT FOR c IN coalesce(commonest, [])] AS top_cwe_flags
FROM (
    SELECT doc_id, coalesce([c FOR c IN cwes IF c IS NOT NULL], []) AS named,
        (SELECT list(cwe_id ORDER BY place) FROM top_cwes WHERE top_cwes.source = 'ALL') AS commonest
    FROM advisory_store
)
