SELECT event_id, event_name, event_date_dt, event_timestamp_utc, user_pseudo_id, ga_session_id,
       md5(coalesce(user_pseudo_id, '_dbt_utils_surrogate_key_null_')) AS user_key,
       md5(concat_ws('-', coalesce(user_pseudo_id, '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(ga_session_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS session_key,
       md5(coalesce(CAST(event_date_dt AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS date_key,
       md5(concat_ws('-', lower(coalesce(device_category, '')), lower(coalesce(device_operating_system, '')),
                          lower(coalesce(device_operating_system_version, '')), lower(coalesce(device_web_browser, '')),
                          lower(coalesce(device_web_browser_version, '')))) AS device_key,
       md5(concat_ws('-', lower(coalesce(geo_country, '')), lower(coalesce(geo_region, '')),
                          lower(coalesce(geo_city, '')))) AS geo_key,
       md5(concat_ws('-',
         lower(regexp_replace(coalesce(traffic_source_source, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_source_medium, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_campaign, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_content, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_term, ''), '^\s+|\s+$', '', 'g')))) AS traffic_key,
       {{page_key:page_location}} AS page_key,
       page_location, page_title, page_referrer, content_group,
       coalesce(event_name IN ('purchase', 'generate_lead', 'sign_up'), false) AS is_conversion,
       event_value_in_usd, engagement_time_msec,
       traffic_source_source AS traffic_source, traffic_source_medium AS traffic_medium, traffic_campaign,
       device_category, device_operating_system AS device_os, device_web_browser AS browser,
       geo_country, geo_region, geo_city
FROM {{staged_events}}
