SELECT user_pseudo_id, ga_session_id, device_category, device_operating_system AS device_os,
       device_operating_system_version AS device_os_version, device_web_browser AS browser,
       device_web_browser_version AS browser_version, geo_country, geo_region, geo_city,
       traffic_source_source AS traffic_source, traffic_source_medium AS traffic_medium,
       traffic_campaign, traffic_content, traffic_term, session_number
FROM (
  SELECT *, max(ga_session_number) OVER (PARTITION BY user_pseudo_id, ga_session_id) AS session_number
  FROM {{staged_events}}
  WHERE ga_session_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
                           ORDER BY event_timestamp_utc, event_id) = 1
