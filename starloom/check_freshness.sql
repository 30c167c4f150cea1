SELECT table_name, make_timestamp(newest) AS newest_ts,
       (epoch_us(TIMESTAMP '2025-03-02 00:00:00') - newest) / 3600000000.0 AS hours_stale,
       (epoch_us(TIMESTAMP '2025-03-02 00:00:00') - newest) / 3600000000.0 > 24 AS is_stale
FROM (
  SELECT 'web_events' AS table_name, max(event_timestamp) AS newest FROM web_events
  UNION ALL
  SELECT 'web_events_intraday', max(event_timestamp) FROM web_events_intraday
)
