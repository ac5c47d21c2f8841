-- uses: advisory_texts
SELECT doc_id, length(text)::INT AS desc_length, len(regexp_extract_all(text, '[^\s\v]+'))::INT AS desc_word_count,
    contains(lower(text), 'injection')::INT AS has_injection,
    contains(lower(text), 'xss')::INT AS has_xss,
    contains(lower(text), 'csrf')::INT AS has_csrf,
    contains(lower(text), 'buffer overflow')::INT AS has_buffer_overflow,
    contains(lower(text), 'sql injection')::INT AS has_sql_injection,
    contains(lower(text), 'authentication')::INT AS has_authentication,
    contains(lower(text), 'authorization')::INT AS has_authorization,
    contains(lower(text), 'encryption')::INT AS has_encryption,
    contains(lower(text), 'vulnerability')::INT AS has_vulnerability,
    contains(lower(text), 'exploit')::INT AS has_exploit,
    contains(lower(text), 'remote code execution')::INT AS has_remote_code_execution,
    contains(lower(text), 'privilege escalation')::INT AS has_privilege_escalation,
    contains(lower(text), 'denial of service')::INT AS has_denial_of_service,
    contains(lower(text), 'memory')::INT AS has_memory,
    contains(lower(text), 'overflow')::INT AS has_overflow,
    contains(lower(text), 'leak')::INT AS has_leak,
    len([w FOR w IN ['critical', 'severe', 'dangerous', 'actively exploited', 'zero-day']
         IF contains(lower(text), w)])::INT AS urgency_score
FROM advisory_texts
