WITH pv AS (
  SELECT event_id, event_timestamp_utc,
         md5(concat_ws('-', coalesce(user_pseudo_id, '_dbt_utils_surrogate_key_null_'),
                            coalesce(CAST(ga_session_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS grp
  FROM {{staged_events}}
  WHERE event_name = 'page_view'
), seq AS (
  SELECT event_id, event_timestamp_utc,
         row_number() OVER w AS view_number_in_session,
         lead(event_timestamp_utc) OVER w AS next_pageview_ts
  FROM pv
  WINDOW w AS (PARTITION BY grp ORDER BY event_timestamp_utc, event_id)
)
SELECT event_id, view_number_in_session, next_pageview_ts,
       (epoch_us(next_pageview_ts) - epoch_us(event_timestamp_utc)) // 1000000 AS time_on_page_sec,
       view_number_in_session = 1 AS is_entrance,
       next_pageview_ts IS NULL AS is_exit
FROM seq
