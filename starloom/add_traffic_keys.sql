SELECT event_id,
       md5(concat_ws('-',
         lower(regexp_replace(coalesce(traffic_source_source, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_source_medium, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_campaign, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_content, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_term, ''), '^\s+|\s+$', '', 'g')))) AS traffic_key
FROM {{staged_events}}
