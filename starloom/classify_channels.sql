WITH t AS (
  SELECT DISTINCT lower(regexp_replace(coalesce(traffic_source_source, ''), '^\s+|\s+$', '', 'g')) AS source, lower(regexp_replace(coalesce(traffic_source_medium, ''), '^\s+|\s+$', '', 'g')) AS medium,
         lower(regexp_replace(coalesce(traffic_campaign, ''), '^\s+|\s+$', '', 'g')) AS campaign, lower(regexp_replace(coalesce(traffic_content, ''), '^\s+|\s+$', '', 'g')) AS content,
         lower(regexp_replace(coalesce(traffic_term, ''), '^\s+|\s+$', '', 'g')) AS term
  FROM {{staged_events}}
  WHERE ga_session_id IS NOT NULL
), h AS (
  SELECT *, CASE WHEN regexp_matches(source, '^(?:https?://)?([^/]+)') THEN regexp_extract(source, '^(?:https?://)?([^/]+)', 1) ELSE source END AS source_host FROM t
), c AS (
  SELECT *, {{channel_rules}} AS channel_grouping FROM h
)
SELECT md5(concat_ws('-', source, medium, campaign, content, term)) AS traffic_key, channel_grouping, source_host,
       channel_grouping IN ('Paid Search', 'Paid Social', 'Display', 'Video') AS is_paid,
       channel_grouping IN ('Organic Search', 'Organic Social', 'Referral', 'Email', 'Direct') AS is_nonpaid
FROM c
