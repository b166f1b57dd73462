SELECT event_id, unnest(regexp_extract_all(lower(text), '[^[:space:]]+')) AS word FROM {{assistant/messages}}
