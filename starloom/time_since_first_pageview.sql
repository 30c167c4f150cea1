SELECT event_id, first_ts AS user_first_pageview_ts,
       (epoch_us(event_timestamp_utc) - epoch_us(first_ts)) // 1000000 AS time_from_first_pageview_sec
FROM (
  SELECT event_id, event_timestamp_utc,
         min(event_timestamp_utc) OVER (PARTITION BY user_pseudo_id) AS first_ts
  FROM {{staged_events}}
  WHERE event_name = 'page_view'
)
