SELECT field, term, oid, name, count(*) OVER (PARTITION BY field, term) AS matches
FROM (
    SELECT DISTINCT name AS field, lower(item) AS term
    FROM {{assistant/block_items}}
    WHERE kind = 'lookup' AND name IN ('cuisine', 'borough')
)
JOIN restaurants ON contains(lower(if(field = 'cuisine', cuisine, borough)), term)
