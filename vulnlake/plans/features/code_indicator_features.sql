-- uses: sample_texts
SELECT sample_id,
    chars AS code_length,
    lines AS line_count,
    (len(string_split(text, '//')) + len(string_split(text, '/*')) - 2) / lines AS comment_ratio,
    (regexp_matches(lowered, 'select')
        AND regexp_matches(lowered, 'from|where'))::INT AS has_select_statement,
    regexp_matches(lowered, 'insert into')::INT AS has_insert_statement,
    (regexp_matches(lowered, 'update')
        AND regexp_matches(lowered, 'set'))::INT AS has_update_statement,
    regexp_matches(lowered, 'delete from')::INT AS has_delete_statement,
    (regexp_matches(lowered, 'createstatement')
        AND NOT regexp_matches(lowered, 'preparedstatement'))::INT AS uses_statement_not_prepared,
    regexp_matches(lowered, '(select|insert|update|delete).*\+')::INT AS has_sql_concat,
    regexp_matches(lowered, 'runtime\.getruntime\(\)\.exec')::INT AS uses_runtime_exec,
    regexp_matches(lowered, 'processbuilder')::INT AS uses_processbuilder,
    regexp_matches(lowered, '(exec|processbuilder).*\+')::INT AS has_command_concat,
    regexp_matches(lowered, 'innerhtml')::INT AS uses_innerhtml,
    regexp_matches(lowered, 'document\.write')::INT AS uses_document_write,
    regexp_matches(lowered, 'eval\(')::INT AS uses_eval,
    regexp_matches(lowered, 'file\(|fileinputstream|fileoutputstream|path\.get')::INT AS uses_file_operations,
    regexp_matches(lowered, '(file|path).*\+')::INT AS has_path_concat,
    regexp_matches(lowered, '\.\.')::INT AS has_dotdot_pattern,
    regexp_matches(lowered, 'password\s*=\s*["''][^"'']{6,}["'']')::INT AS has_password_assignment,
    regexp_matches(lowered, '(api[_-]?key|secret)\s*=\s*["''][a-z0-9]{16,}["'']')::INT AS has_api_key,
    regexp_matches(lowered, 'readobject')::INT AS uses_readobject,
    regexp_matches(lowered, 'pickle\.loads|unpickle')::INT AS uses_pickle,
    regexp_matches(lowered, 'md5')::INT AS uses_md5,
    (regexp_matches(lowered, 'sha1')
        AND NOT regexp_matches(lowered, 'sha256'))::INT AS uses_sha1,
    (regexp_matches(lowered, 'des')
        AND NOT regexp_matches(lowered, 'aes'))::INT AS uses_des
FROM sample_texts
