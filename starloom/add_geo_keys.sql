SELECT event_id,
       md5(concat_ws('-', lower(coalesce(geo_country, '')), lower(coalesce(geo_region, '')),
                          lower(coalesce(geo_city, '')))) AS geo_key
FROM {{staged_events}}
