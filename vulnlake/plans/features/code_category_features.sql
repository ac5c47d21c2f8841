-- uses: sample_texts
SELECT sample_id,
    chars,
    lines,
    words,
    list_sum([contains(lowered, t)::INT
        FOR t IN ['select', 'insert', 'update', 'delete', 'drop', 'union', 'exec', 'execute']])::INT AS sql_terms,
    list_sum([contains(lowered, t)::INT
        FOR t IN ['eval', 'exec', 'system', 'shell', 'runtime', 'subprocess', 'popen']])::INT AS exec_terms,
    list_sum([contains(lowered, t)::INT
        FOR t IN ['open', 'read', 'write', 'file', 'include', 'require', 'load']])::INT AS file_terms,
    list_sum([contains(lowered, t)::INT FOR t IN ['md5', 'sha1', 'des', 'rc4']])::INT AS crypto_terms,
    list_sum([contains(lowered, t)::INT
        FOR t IN ['request', 'post', 'get', 'cookie', 'session']])::INT AS web_terms,
    list_sum([contains(lowered, t)::INT
        FOR t IN ['password', 'secret', 'key', 'token', 'api_key', 'credential']])::INT AS secret_terms,
    list_sum([contains(lowered, t)::INT
        FOR t IN ['eval', 'exec', 'system', 'sql', 'query', 'select', 'insert', 'update', 'delete', 'password',
            'secret', 'md5', 'sha1', 'pickle']])::INT AS danger_terms,
    list_sum([contains(text, t)::INT
        FOR t IN ['${', '%s', '%d', '#{', '../', '..\', '<script', 'innerHTML', 'document.', 'pickle.loads',
            'unserialize', 'eval(']])::INT AS indicator_terms,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['+']])::INT AS pluses,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['"']])::INT AS double_quotes,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['''']])::INT AS single_quotes,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['(']])::INT AS parens,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['[']])::INT AS brackets,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['{']])::INT AS braces,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['def ', 'function ', 'public ']])::INT AS definitions,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['class ']])::INT AS classes,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['import ', 'require']])::INT AS imports,
    regexp_matches(text, ' \+ ')::INT AS has_concat,
    regexp_matches(text, '\.format\(')::INT AS has_format,
    regexp_matches(text, 'f["'']')::INT AS has_f_string,
    regexp_matches(text, '\?')::INT AS has_placeholder,
    regexp_matches(text, '\.\./|\.\.\\')::INT AS has_traversal,
    regexp_matches(lowered, 'prepared')::INT AS has_prepared,
    regexp_matches(lowered, 'escape|sanitize')::INT AS has_escaping
FROM sample_texts
