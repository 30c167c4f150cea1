SELECT v.event_date_dt, v.page_key, any_value({{url_domain:page_location}}) AS page_domain, any_value({{url_path:page_location}}) AS page_path,
       count(*) AS pageviews, count(*) FILTER (WHERE is_exit) AS exits, count(*) FILTER (WHERE is_exit) / count(*) AS exit_rate,
       median(time_on_page_sec) AS median_time_on_page_sec
FROM {{query:fact_pageview}} v
WHERE v.page_key IS NOT NULL
GROUP BY 1, 2
