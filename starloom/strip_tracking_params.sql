SELECT url, {{url_query:url}} AS query, {{url_clean_query:url}} AS query_clean
FROM (SELECT DISTINCT {{text:page_location}} AS url FROM web_events)
WHERE url IS NOT NULL
