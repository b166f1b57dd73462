SELECT DISTINCT event_id, text FROM chat_events WHERE event = 'user' AND text IS NOT NULL
