SELECT cwe_id, name, total_cves, avg_score, descriptions[1:10] AS sample_descriptions,
    list_sort([k FOR k IN [
        'eval', 'exec', 'system', 'shell', 'command', 'query', 'sql', 'inject', 'deserialize', 'unserialize', 'pickle',
        'yaml.load', 'password', 'secret', 'api.key', 'token', 'credential', 'md5', 'sha1', 'des', 'rc4', 'ecb',
        'file.read', 'file.write', 'path.join', 'open(', 'request.', 'input', 'param', 'user.supplied', 'concatenat',
        'format.string', 'template', 'reflection', 'dynamic.code', 'unsafe', 'xxe', 'xml.parse', 'entity', 'redirect',
        'forward', 'sendredirect'] IF contains(all_text, k)]) AS keywords
FROM (
    SELECT cwe_id, name, count(*) AS total_cves, avg(cvss_score) AS avg_score,
        list(coalesce(description, '') ORDER BY doc_id) AS descriptions,
        string_agg(lower(description), chr(10)) AS all_text
    FROM cwe_catalog JOIN advisory_store ON source = 'CVE' AND list_contains(cwes, cwe_id)
    GROUP BY ALL
)
