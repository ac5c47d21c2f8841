-- uses: sample_texts
SELECT sample_id,
    chars AS code_length,
    lines AS num_lines,
    chars / lines AS avg_line_length,
    regexp_matches(lowered, 'select|insert|update|delete|drop')::INT AS has_sql_keywords,
    regexp_matches(lowered, '\bexec\b|\beval\b')::INT AS has_exec_eval,
    regexp_matches(lowered, 'system\(|popen\(|shell=true')::INT AS has_system_call,
    regexp_matches(lowered, 'open\(|read\(|write\(')::INT AS has_file_ops,
    regexp_matches(lowered, 'socket\(|request\.|urllib')::INT AS has_network,
    regexp_matches(lowered, 'md5|sha1|hashlib|crypto')::INT AS has_crypto,
    regexp_matches(lowered, 'pickle|yaml\.load|unserialize')::INT AS has_pickle,
    regexp_matches(lowered, 'password|passwd|pwd|secret|key')::INT AS has_password,
    regexp_matches(text, '\+\s*["'']|["'']\s*\+')::INT AS has_string_concat,
    regexp_matches(text, 'f["'']')::INT AS has_f_string,
    regexp_matches(text, '\.format\(|%\s*\(')::INT AS has_format,
    regexp_matches(text, '=\s*["''][^"'']{8,}["'']')::INT AS has_hardcoded_string,
    regexp_matches(text, '\.\.|/etc/|/var/')::INT AS has_path_traversal
FROM sample_texts
