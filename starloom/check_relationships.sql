WITH pv AS (
  SELECT event_id, {{page_key:page_location}} AS page_key
  FROM {{staged_events}}
  WHERE event_name = 'page_view'
), pages AS (
  SELECT DISTINCT {{page_key:page_location}} AS page_key
  FROM {{staged_events}}
  WHERE event_name = 'page_view' AND page_location IS NOT NULL
)
SELECT event_id, page_key FROM pv
WHERE page_key IS NOT NULL AND page_key NOT IN (SELECT page_key FROM pages)
