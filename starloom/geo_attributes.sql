SELECT md5(concat_ws('-', country, region, city)) AS geo_key,
       CASE WHEN city NOT IN ('', '(not set)') THEN 'city'
            WHEN region NOT IN ('', '(not set)') THEN 'region'
            WHEN country NOT IN ('', '(not set)') THEN 'country'
            ELSE 'unknown' END AS geo_scope,
       trim(country) IN ('austria', 'belgium', 'bulgaria', 'croatia', 'cyprus', 'czechia', 'denmark',
                         'estonia', 'finland', 'france', 'germany', 'greece', 'hungary', 'ireland', 'italy',
                         'latvia', 'lithuania', 'luxembourg', 'malta', 'netherlands', 'poland', 'portugal',
                         'romania', 'slovakia', 'slovenia', 'spain', 'sweden') AS is_eu_member
FROM (
  SELECT DISTINCT lower(coalesce(geo_country, '')) AS country, lower(coalesce(geo_region, '')) AS region,
                  lower(coalesce(geo_city, '')) AS city
  FROM {{staged_events}}
)
