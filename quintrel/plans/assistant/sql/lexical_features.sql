WITH tokens AS (
    SELECT event_id, len(every) AS total, generate_subscripts(every, 1) AS place, unnest(every) AS token
    FROM (SELECT event_id, regexp_extract_all(text, '[^[:space:]]+') AS every FROM {{assistant/messages}})
), flagged AS (
    SELECT
        event_id, (place - 1)::INTEGER AS position, token, place = 1 AS is_first, place = total AS is_last,
        regexp_full_match(token, '[0-9]+') AS is_digit,
        regexp_matches(token, '\p{Ll}') AND NOT regexp_matches(token, '\p{Lu}') AS is_lower,
        regexp_matches(token, '\p{Lu}') AND NOT regexp_matches(token, '\p{Ll}') AS is_upper,
        regexp_full_match(token, '[^\p{Lu}\p{Ll}]*\p{Lu}\p{Ll}*([^\p{Lu}\p{Ll}]+\p{Lu}\p{Ll}*)*[^\p{Lu}\p{Ll}]*')
            AS is_title
    FROM tokens
)
SELECT
    *,
    lag(is_lower) OVER message AS prev_lower, lag(is_upper) OVER message AS prev_upper,
    lag(is_title) OVER message AS prev_title, lead(is_lower) OVER message AS next_lower,
    lead(is_upper) OVER message AS next_upper, lead(is_title) OVER message AS next_title
FROM flagged
WINDOW message AS (PARTITION BY event_id ORDER BY position)
