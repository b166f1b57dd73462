SELECT
    line_id, label, family AS label_multiclass,
    (label * dense_rank() OVER (PARTITION BY label ORDER BY family))::INTEGER AS class_code,
    domain, no_dots,
    coalesce(array_to_string([substr(no_dots, place, 2) FOR place IN generate_series(1, bigram_count)], ' '), '')
        AS bigrams
FROM {{domains/labelled_names}}
