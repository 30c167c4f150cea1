SELECT event_id,
       md5(concat_ws('-', lower(coalesce(device_category, '')), lower(coalesce(device_operating_system, '')),
                          lower(coalesce(device_operating_system_version, '')), lower(coalesce(device_web_browser, '')),
                          lower(coalesce(device_web_browser_version, '')))) AS device_key
FROM {{staged_events}}
