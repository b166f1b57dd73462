WITH slots AS (
    SELECT DISTINCT
        event_id, ts, name AS slot, text,
        lower(text) IN (SELECT lower(name) FROM restaurants) AS registered,
        CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d')
            WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
            WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(text, '%Y/%m/%d')
            WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4}') THEN try_strptime(text, '%d-%m-%Y')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%d/%m/%Y')
        END::DATE AS written_date
    FROM chat_events
    WHERE event = 'slot'
)
SELECT
    event_id, slot,
    CASE
        WHEN starts_with(slot, 'restaurant_name') THEN if(registered, text, NULL)
        WHEN slot = 'people_number'
            THEN if(regexp_full_match(text, '\d+') AND regexp_matches(text, '[1-9]'), text, NULL)
        WHEN slot = 'phone_number' THEN if(length(text) = 10, text, NULL)
        WHEN slot = 'time' THEN if(
            regexp_full_match(text, '\d\d?:\d\d?') AND try_cast(split_part(text, ':', 1) AS INTEGER) < 24
                AND try_cast(split_part(text, ':', 2) AS INTEGER) < 60,
            text, NULL
        )
        WHEN slot = 'score_review'
            THEN if(regexp_full_match(text, '[[:space:]]*[1-5][[:space:]]*'), regexp_extract(text, '\d'), NULL)
        WHEN slot = 'date' THEN if(written_date >= ts::DATE, written_date::VARCHAR, NULL)
        ELSE text
    END AS value,
    CASE WHEN text IS NULL THEN 'cleared' WHEN value IS NULL THEN 'invalid' ELSE 'valid' END AS outcome
FROM slots
