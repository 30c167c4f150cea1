SELECT event_id, event_date_dt, event_name
FROM {{staged_events}}
WHERE event_date_dt >= DATE '2025-03-02' - INTERVAL 7 DAY
