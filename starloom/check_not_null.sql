SELECT 'event_date' AS column_name, count(*) FILTER (WHERE event_date IS NULL) AS null_rows FROM web_events
UNION ALL SELECT 'event_timestamp', count(*) FILTER (WHERE event_timestamp IS NULL) FROM web_events
UNION ALL SELECT 'event_name', count(*) FILTER (WHERE event_name IS NULL) FROM web_events
UNION ALL SELECT 'user_pseudo_id', count(*) FILTER (WHERE user_pseudo_id IS NULL) FROM web_events
