SELECT event_id, actual, intent AS predicted FROM {{assistant/usable_guesses}} WHERE place = 1 AND actual IS NOT NULL
