SELECT url,
       CASE WHEN regexp_matches(url, '^https?://([^/]+)') THEN regexp_extract(url, '^https?://([^/]+)', 1) END AS host,
       {{url_path:url}} AS path, {{url_query:url}} AS query
FROM (SELECT DISTINCT {{text:page_location}} AS url FROM web_events)
WHERE url IS NOT NULL
