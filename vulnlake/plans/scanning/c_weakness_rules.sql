-- uses: c_chunks
SELECT file_id, chunk_index, if(len(met) > 0, met, ['CWE-Unknown']) AS probable_cwes
FROM (
    SELECT *, list_where(['CWE-787', 'CWE-416', 'CWE-190', 'CWE-476', 'CWE-78', 'CWE-134', 'CWE-20'], [
        regexp_matches(code, '(?i)strcpy\(|strcat\(|gets\(|sprintf\(')
            AND NOT regexp_matches(code, '(?i)strncpy|strncat|fgets|snprintf'),
        len(regexp_extract_all(code, '(?i)free\(')) >= 2,
        regexp_matches(code, '(?i)malloc\s*\([^)]*[+*]'),
        len([n FOR n IN range(2, len(lines) + 1) IF contains(lines[n], '->')
             AND NOT regexp_matches(array_to_string(lines[greatest(n - 3, 1):n - 1], ' '), '(?i)if|null|==|!=')]) > 0,
        regexp_matches(code, '(?i)system\(|popen\(|execv'),
        regexp_matches(code, 'printf\s*\([^"]*%[^"]*\)') AND NOT regexp_matches(code, 'printf\s*\(\s*"'),
        regexp_matches(code, '(?i)scanf\(|gets\(') AND NOT regexp_matches(code, '(?i)strlen|sizeof|validate|bounds')
    ]) AS met
    FROM (SELECT *, string_split(code, chr(10)) AS lines FROM c_chunks)
)
