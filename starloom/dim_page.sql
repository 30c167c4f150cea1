SELECT {{page_key:page_location}} AS page_key,
       any_value({{url_domain:page_location}}) AS page_domain,
       any_value({{url_path:page_location}}) AS page_path,
       any_value({{url_clean_query:page_location}}) AS page_query_clean,
       arg_max(page_title, (event_timestamp_utc, event_id)) FILTER (WHERE page_title IS NOT NULL) AS page_title_latest,
       min(event_timestamp_utc) AS first_seen_ts,
       max(event_timestamp_utc) AS last_seen_ts,
       count(*) AS observed_views
FROM {{staged_events}}
WHERE event_name = 'page_view' AND page_location IS NOT NULL
GROUP BY 1
