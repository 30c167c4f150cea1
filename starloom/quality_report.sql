WITH staged AS {{staged_events}},
counts AS (
  SELECT 'not_null_event_date' AS check_name, count(*) FILTER (WHERE event_date IS NULL) AS failing_rows FROM web_events
  UNION ALL
  SELECT 'not_null_user_pseudo_id', count(*) FILTER (WHERE user_pseudo_id IS NULL) FROM web_events
  UNION ALL
  SELECT 'unique_pseudo_user_id', count(*) FROM user_snapshots
  WHERE pseudo_user_id IN (SELECT pseudo_user_id FROM user_snapshots WHERE pseudo_user_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'unique_event_id', count(*) FROM staged
  WHERE event_id IN (SELECT event_id FROM staged GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'not_null_page_key', count(*) FILTER (WHERE page_location IS NULL) FROM staged WHERE event_name = 'page_view'
  UNION ALL
  SELECT 'relationship_page_key', count(*) FROM {{query:check_relationships}}
  UNION ALL
  SELECT 'accepted_platform', count(*) FILTER (WHERE platform IS NOT NULL AND platform NOT IN ('WEB', 'ANDROID', 'IOS'))
  FROM web_events
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'pass' ELSE 'warn' END AS status
FROM counts
