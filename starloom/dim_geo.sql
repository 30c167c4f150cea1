SELECT md5(concat_ws('-', country, region, city)) AS geo_key, country, region, city,
       continent, sub_continent, metro, first_seen_ts, last_seen_ts,
       users_observed, events_observed, users_observed AS user_ids_observed
FROM (
  SELECT lower(coalesce(geo_country, '')) AS country,
         lower(coalesce(geo_region, '')) AS region,
         lower(coalesce(geo_city, '')) AS city,
         arg_max(geo_continent, (event_timestamp_utc, event_id)) FILTER (WHERE geo_continent <> '') AS continent,
         arg_max(geo_sub_continent, (event_timestamp_utc, event_id)) FILTER (WHERE geo_sub_continent <> '') AS sub_continent,
         arg_max(geo_metro, (event_timestamp_utc, event_id)) FILTER (WHERE geo_metro <> '') AS metro,
         min(event_timestamp_utc) AS first_seen_ts,
         max(event_timestamp_utc) AS last_seen_ts,
         count(DISTINCT user_pseudo_id) AS users_observed,
         count(*) AS events_observed
  FROM {{staged_events}}
  GROUP BY 1, 2, 3
)
