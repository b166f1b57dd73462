SELECT
    line_id,
    split_part(path, '/', 1) AS family,
    (family <> 'legit')::INTEGER AS label,
    value AS domain,
    replace(value, '.', '') AS no_dots,
    greatest(length(no_dots) - 1, 0)::INTEGER AS bigram_count
FROM domain_lists
WHERE value <> ''
