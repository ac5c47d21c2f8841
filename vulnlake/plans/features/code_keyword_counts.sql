-- uses: sample_texts
SELECT sample_id,
    chars,
    lines,
    words,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['(']])::INT AS parens,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['.']])::INT AS dots,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['+']])::INT AS pluses,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['f"', 'f''', '`']])::INT AS interpolations,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['"', '''']])::INT AS quotes,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['re.', 'regex', '/^']])::INT AS regexes,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['//', '#']])::INT AS line_comments,
    list_sum([len(string_split(text, t)) - 1 FOR t IN ['/*', '"""']])::INT AS block_comments,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['if', 'else', 'for', 'while', 'switch', 'case', 'try', 'catch', 'finally']])::INT AS control,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['select', 'insert', 'update', 'delete', 'drop', 'create', 'alter', 'where',
            'from']])::INT AS sql_words,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['exec', 'eval', 'system', 'popen', 'subprocess', 'runtime', 'processbuilder',
            'shell']])::INT AS exec_words,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['open', 'file', 'read', 'write', 'path', 'sendfile', 'readfile']])::INT AS file_words,
    list_sum([len(string_split(lowered, t)) - 1 FOR t IN ['md5', 'sha1', 'des', 'rc4']])::INT AS weak_crypto,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['sha256', 'sha512', 'bcrypt', 'argon2', 'aes256']])::INT AS strong_crypto,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['escape', 'sanitize', 'validate', 'filter', 'whitelist', 'prepare',
            'parameterized']])::INT AS sanitizers,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['request', 'input', 'argv', 'query', 'params', 'form', 'body', 'cookie', 'header']])::INT AS inputs,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['innerhtml', 'eval', 'exec', 'system', 'query', 'execute']])::INT AS sinks,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['int', 'str', 'bool', 'float', 'string', 'number', 'boolean']])::INT AS type_words,
    list_sum([len(string_split(lowered, t)) - 1 FOR t IN ['try']])::INT AS tries,
    list_sum([len(string_split(lowered, t)) - 1 FOR t IN ['except', 'catch']])::INT AS catches,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['getenv', 'process.env', 'os.environ', 'system.getenv']])::INT AS env_reads,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['pickle', 'unserialize', 'deserialize', 'readobject', 'loads']])::INT AS deserializers,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['xml', 'etree', 'documentbuilder', 'saxparser']])::INT AS xml_words,
    list_sum([len(string_split(lowered, t)) - 1
        FOR t IN ['@csrf', '@authorize', '@authenticate', '@secure', '@validated']])::INT AS markers,
    regexp_matches(lowered, 'password\s*=\s*["'']')::INT
        + regexp_matches(lowered, 'api[_-]?key\s*=\s*["'']')::INT
        + regexp_matches(lowered, 'secret\s*=\s*["'']')::INT
        + regexp_matches(lowered, 'token\s*=\s*["''][a-z0-9]')::INT AS hardcoded
FROM sample_texts
