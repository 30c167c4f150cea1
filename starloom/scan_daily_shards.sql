SELECT table_suffix, CAST(strptime(table_suffix, '%Y%m%d') AS DATE) AS shard_date, event_date,
       event_timestamp, event_name, user_pseudo_id, event_bundle_sequence_id
FROM (
  SELECT table_suffix, event_date, event_timestamp, event_name, user_pseudo_id, event_bundle_sequence_id
  FROM web_events
  UNION ALL
  SELECT table_suffix, event_date, event_timestamp, event_name, user_pseudo_id, event_bundle_sequence_id
  FROM web_events_intraday
)
WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND table_suffix >= '20250101'
