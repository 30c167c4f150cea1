SELECT md5(concat_ws('-', s, m, c, co, t)) AS traffic_key,
       count(DISTINCT (user_pseudo_id, ga_session_id)) AS sessions
FROM (
  SELECT lower(regexp_replace(coalesce(traffic_source_source, ''), '^\s+|\s+$', '', 'g')) AS s,
         lower(regexp_replace(coalesce(traffic_source_medium, ''), '^\s+|\s+$', '', 'g')) AS m,
         lower(regexp_replace(coalesce(traffic_campaign, ''), '^\s+|\s+$', '', 'g')) AS c,
         lower(regexp_replace(coalesce(traffic_content, ''), '^\s+|\s+$', '', 'g')) AS co,
         lower(regexp_replace(coalesce(traffic_term, ''), '^\s+|\s+$', '', 'g')) AS t,
         user_pseudo_id, ga_session_id
  FROM {{staged_events}}
  WHERE ga_session_id IS NOT NULL
)
GROUP BY 1
