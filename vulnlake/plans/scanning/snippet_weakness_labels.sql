-- uses: sample_texts
SELECT sample_id, list_sort(list_where(['CWE-89', 'CWE-78', 'CWE-79', 'CWE-22', 'CWE-798', 'CWE-502', 'CWE-611'], [
    (regexp_matches(text, '(?i)(select|insert|update|delete).*\+.*\w|(execute|create)Query\([^)]*\+')
        OR regexp_matches(text, '(?i)execute\([^)]*".*select|Statement.*execute|createNativeQuery'))
        AND NOT contains(lowered, 'preparedstatement'),
    regexp_matches(text, '(?i)Runtime\.getRuntime\(\)\.exec|ProcessBuilder.*start|(exec|system)\([^)]*\+')
        OR regexp_matches(text, '(?i)subprocess\.(call|run|Popen)|os\.system'),
    regexp_matches(text, '(?i)innerHTML\s*=|document\.write\(|eval\(|<script.*\+|response\.getWriter\(\)\.write.*\+')
        AND NOT regexp_matches(lowered, 'htmlescape|sanitize'),
    regexp_matches(text, '(?i)(File|Path|FileInputStream|FileReader|Paths\.get|open)\([^)]*\+')
        AND NOT regexp_matches(lowered, 'sanitize|validate'),
    (regexp_matches(lowered, 'password\s*=\s*["''][^"'']{6,}["'']|(api[_-]?key|secret)\s*=\s*["''][^"'']+["'']')
        OR regexp_matches(lowered, 'token\s*=\s*["''][^"'']{10,}["'']'))
        AND NOT regexp_matches(lowered, 'example|test'),
    regexp_matches(text, '(?i)ObjectInputStream.*readObject|pickle\.load|yaml\.load\(|unserialize\('),
    regexp_matches(text, '(?i)DocumentBuilderFactory|SAXParserFactory|XMLInputFactory')
        AND NOT contains(text, 'setFeature')
])) AS cwes
FROM sample_texts
