SELECT md5(concat_ws('-', device_category, os, os_version, browser, browser_version)) AS device_key,
       device_category, os, os_version, browser, browser_version,
       lower(coalesce(brand, '')) AS brand, lower(coalesce(model, '')) AS model,
       lower(coalesce(marketing, '')) AS marketing_name, hardware_model, language,
       coalesce(lower(lat) IN ('true', '1', 'yes'), false) AS limit_ad_tracking,
       CASE
         WHEN browser LIKE '%edge%' THEN 'edge'
         WHEN browser LIKE '%firefox%' THEN 'firefox'
         WHEN browser LIKE '%samsung%' THEN 'samsung internet'
         WHEN browser LIKE '%opera%' THEN 'opera'
         WHEN browser LIKE '%safari%' AND browser NOT LIKE '%chrome%' THEN 'safari'
         WHEN browser LIKE '%chrome%' THEN 'chrome'
         ELSE browser
       END AS browser_family,
       device_category IN ('mobile', 'tablet') AS is_mobile,
       device_category = 'tablet' AS is_tablet,
       device_category = 'desktop' AS is_desktop,
       first_seen_ts, last_seen_ts, events_observed, users_observed
FROM (
  SELECT lower(coalesce(device_category, '')) AS device_category,
         lower(coalesce(device_operating_system, '')) AS os,
         lower(coalesce(device_operating_system_version, '')) AS os_version,
         lower(coalesce(device_web_browser, '')) AS browser,
         lower(coalesce(device_web_browser_version, '')) AS browser_version,
         arg_max(device_mobile_brand_name, (event_timestamp_utc, event_id)) FILTER (WHERE device_mobile_brand_name IS NOT NULL) AS brand,
         arg_max(device_mobile_model_name, (event_timestamp_utc, event_id)) FILTER (WHERE device_mobile_model_name IS NOT NULL) AS model,
         arg_max(device_mobile_marketing_name, (event_timestamp_utc, event_id)) FILTER (WHERE device_mobile_marketing_name IS NOT NULL) AS marketing,
         arg_max(device_mobile_os_hardware_model, (event_timestamp_utc, event_id)) FILTER (WHERE device_mobile_os_hardware_model IS NOT NULL) AS hardware_model,
         arg_max(device_language, (event_timestamp_utc, event_id)) FILTER (WHERE device_language IS NOT NULL) AS language,
         arg_max(device_is_limited_ad_tracking, (event_timestamp_utc, event_id)) FILTER (WHERE device_is_limited_ad_tracking IS NOT NULL) AS lat,
         min(event_timestamp_utc) AS first_seen_ts,
         max(event_timestamp_utc) AS last_seen_ts,
         count(*) AS events_observed,
         count(DISTINCT user_pseudo_id) AS users_observed
  FROM {{staged_events}}
  GROUP BY 1, 2, 3, 4, 5
)
