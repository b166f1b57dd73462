SELECT
    family, dimension, count(*) AS domains,
    avg(value) AS mean, var_pop(value) AS variance, stddev_pop(value) AS deviation
FROM (
    SELECT family, (generate_subscripts(features, 1) - 1)::INTEGER AS dimension, unnest(features) AS value
    FROM {{domains/embed_domains}}
)
GROUP BY family, dimension
