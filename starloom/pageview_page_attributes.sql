SELECT event_id, {{page_key:page_location}} AS page_key,
       CASE WHEN page_location IS NOT NULL THEN {{url_domain:page_location}} END AS page_domain,
       CASE WHEN page_location IS NOT NULL THEN {{url_path:page_location}} END AS page_path,
       CASE WHEN page_location IS NOT NULL THEN {{url_clean_query:page_location}} END AS page_query_clean
FROM {{staged_events}}
WHERE event_name = 'page_view'
