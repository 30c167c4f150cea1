SELECT user_pseudo_id, ga_session_id, page_location AS lp_location, page_title AS lp_title,
       page_path AS lp_path,
       CASE WHEN regexp_matches(page_location, 'https?://([^/]+)')
            THEN regexp_extract(page_location, 'https?://([^/]+)', 1) END AS lp_host
FROM {{staged_events}}
WHERE ga_session_id IS NOT NULL AND event_name = 'page_view'
QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
                           ORDER BY event_timestamp_utc, event_id) = 1
