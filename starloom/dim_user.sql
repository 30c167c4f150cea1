SELECT md5(user_pseudo_id) AS user_key, user_pseudo_id,
       min(event_timestamp_utc) OVER w AS first_seen_ts, max(event_timestamp_utc) OVER w AS last_seen_ts,
       device_category AS device_category_latest, device_operating_system AS os_latest,
       geo_country AS country_latest, geo_region AS region_latest, geo_city AS city_latest,
       last_value(user_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp_utc, event_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS user_id,
       CAST(min(event_timestamp_utc) OVER w AS DATE) AS first_seen_date,
       CAST(max(event_timestamp_utc) OVER w AS DATE) AS last_seen_date
FROM {{staged_events}}
WHERE user_pseudo_id IS NOT NULL
WINDOW w AS (PARTITION BY user_pseudo_id)
QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp_utc DESC, event_id DESC) = 1
