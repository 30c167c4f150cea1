SELECT url, {{url_domain:url}} AS page_domain, {{url_path:url}} AS path,
       {{url_clean_query:url}} AS query_clean, {{page_key:url}} AS page_key
FROM (SELECT DISTINCT {{text:page_location}} AS url FROM web_events)
WHERE url IS NOT NULL
