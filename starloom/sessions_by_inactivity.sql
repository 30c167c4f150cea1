WITH ev AS (
  SELECT user_pseudo_id, event_timestamp_utc AS t, event_name, ga_session_id,
         coalesce(event_timestamp_utc > lag(event_timestamp_utc) OVER w + INTERVAL 30 MINUTE, true) AS starts
  FROM {{staged_events}} WHERE user_pseudo_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp_utc)
), numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_pseudo_id ORDER BY t) AS BIGINT) AS session_number FROM ev
)
SELECT user_pseudo_id, session_number, min(t) AS session_start_ts, max(t) AS session_end_ts, count(*) AS events,
       count(*) FILTER (event_name = 'page_view') AS pageviews, count(*) FILTER (ga_session_id IS NULL) AS events_without_id,
       count(DISTINCT ga_session_id) AS exported_sessions
FROM numbered GROUP BY 1, 2
