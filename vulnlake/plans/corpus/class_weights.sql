SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_index, samples,
    samples / sum(samples) OVER () AS share,
    sum(samples) OVER () / (count(*) OVER () * samples) AS balanced_weight,
    1 - samples / sum(samples) OVER () AS complement_weight
FROM (SELECT cwe_id AS label, count(*) AS samples FROM code_samples WHERE cwe_id IS NOT NULL GROUP BY ALL)
