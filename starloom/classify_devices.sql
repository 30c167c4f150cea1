SELECT md5(concat_ws('-', device_category, os, os_version, browser, browser_version)) AS device_key,
       device_category, browser,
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
       device_category = 'desktop' AS is_desktop
FROM (
  SELECT DISTINCT lower(coalesce(device_category, '')) AS device_category,
         lower(coalesce(device_operating_system, '')) AS os,
         lower(coalesce(device_operating_system_version, '')) AS os_version,
         lower(coalesce(device_web_browser, '')) AS browser,
         lower(coalesce(device_web_browser_version, '')) AS browser_version
  FROM {{staged_events}}
)
