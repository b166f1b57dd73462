WITH names AS {{domains/labelled_names}},
shapes AS (
    SELECT
        family, min(bigram_count) AS low, max(bigram_count) AS high,
        stddev_samp(bigram_count) * pow(count(*), -0.2) AS bandwidth
    FROM names
    GROUP BY family
    HAVING low < high
), grid AS (
    SELECT family, point, low + (high - low) * point / 199 AS x, bandwidth
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM shapes)
), curves AS (
    SELECT
        family, point, x, bandwidth,
        avg(exp(-pow((x - bigram_count) / bandwidth, 2) / 2) / bandwidth) / sqrt(2 * pi()) AS height
    FROM grid JOIN names USING (family)
    GROUP BY family, point, x, bandwidth
)
SELECT family, point, x, bandwidth, if(height < 1e-12, 0, height) AS density FROM curves
