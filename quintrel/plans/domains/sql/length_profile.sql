SELECT family, bigram_count, count(*) AS domains, count(*) / sum(count(*)) OVER (PARTITION BY family) AS share
FROM {{domains/labelled_names}}
GROUP BY family, bigram_count
