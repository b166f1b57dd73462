WITH listed AS (
    SELECT name, '(?i)(^|[^\pL\p{Nd}_])(' || string_agg(regexp_escape(item), '|') || ')($|[^\pL\p{Nd}_])' AS pattern
    FROM {{assistant/block_items}}
    WHERE kind = 'lookup'
    GROUP BY name
), found AS (
    SELECT text, list(name) AS names
    FROM (
        SELECT DISTINCT text, term.name
        FROM {{assistant/messages}} JOIN {{assistant/block_items}} AS term
            ON term.kind = 'lookup' AND contains(lower(text), lower(item))
    )
    JOIN listed USING (name)
    WHERE regexp_matches(text, pattern)
    GROUP BY text
)
SELECT
    event_id,
    regexp_matches(text, '(^|[^\pL\p{Nd}_])\d\d:\d\d($|[^\pL\p{Nd}_])') AS has_time,
    regexp_matches(
        text,
        '(^|[^\pL\p{Nd}_])(\d{4}-\d\d-\d\d|\d{8}|\d{4}/\d\d/\d\d|\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4})($|[^\pL\p{Nd}_])'
    ) AS has_date,
    regexp_full_match(text, '\d{1,3}') AS has_integer_number,
    regexp_matches(text, '\d{10}') AS has_phone_number,
    coalesce(list_contains(names, 'borough'), false) AS has_borough,
    coalesce(list_contains(names, 'cuisine'), false) AS has_cuisine
FROM {{assistant/messages}} LEFT JOIN found USING (text)
