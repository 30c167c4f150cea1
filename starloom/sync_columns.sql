WITH existing AS {{staged_events_before:20250215}},
batch AS {{staged_events_from:20250215}}
SELECT event_id, event_date_dt, event_name, CAST(NULL AS VARCHAR) AS user_pseudo_id
FROM existing WHERE event_id NOT IN (SELECT event_id FROM batch)
UNION ALL
SELECT event_id, event_date_dt, event_name, user_pseudo_id
FROM batch
