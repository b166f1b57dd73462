WITH names AS {{domains/labelled_names}},
places AS (SELECT *, unnest(generate_series(1, (SELECT max(bigram_count) FROM names))) AS place FROM names)
SELECT line_id, family, bigram_count, flatten(list(coalesce(vector, [0, 0, 0]::FLOAT[]) ORDER BY place)) AS features
FROM places LEFT JOIN {{domains/bigram_vectors}} ON token = if(place <= bigram_count, substr(no_dots, place, 2), NULL)
GROUP BY line_id, family, bigram_count
