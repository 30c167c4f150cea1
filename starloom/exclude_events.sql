SELECT event_id, event_name
FROM {{staged_events}}
WHERE event_name IS NULL OR event_name NOT IN ('session_start', 'first_visit', 'scroll')
