WITH t AS (
  SELECT lower(regexp_replace(coalesce(traffic_source_source, ''), '^\s+|\s+$', '', 'g')) AS source, lower(regexp_replace(coalesce(traffic_source_medium, ''), '^\s+|\s+$', '', 'g')) AS medium,
         lower(regexp_replace(coalesce(traffic_campaign, ''), '^\s+|\s+$', '', 'g')) AS campaign, lower(regexp_replace(coalesce(traffic_content, ''), '^\s+|\s+$', '', 'g')) AS content,
         lower(regexp_replace(coalesce(traffic_term, ''), '^\s+|\s+$', '', 'g')) AS term,
         min(event_timestamp_utc) AS first_seen_ts, max(event_timestamp_utc) AS last_seen_ts,
         count(*) AS events_observed, count(DISTINCT user_pseudo_id) AS users_observed
  FROM {{staged_events}}
  WHERE ga_session_id IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
), h AS (
  SELECT *, CASE WHEN regexp_matches(source, '^(?:https?://)?([^/]+)') THEN regexp_extract(source, '^(?:https?://)?([^/]+)', 1) ELSE source END AS source_host FROM t
), c AS (
  SELECT *, {{channel_rules}} AS channel_grouping FROM h
)
SELECT md5(concat_ws('-', source, medium, campaign, content, term)) AS traffic_key,
       source, medium, campaign, content, term,
       CASE WHEN nullif(source, '') IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(nullif(source, '')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(nullif(source, ''), i - 1, 1), '[\pL\pN]') THEN upper(substr(nullif(source, ''), i, 1)) ELSE lower(substr(nullif(source, ''), i, 1)) END), '') END AS source_display,
       nullif(medium, '') AS medium_display,
       CASE WHEN nullif(campaign, '') IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(nullif(campaign, '')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(nullif(campaign, ''), i - 1, 1), '[\pL\pN]') THEN upper(substr(nullif(campaign, ''), i, 1)) ELSE lower(substr(nullif(campaign, ''), i, 1)) END), '') END AS campaign_display,
       CASE WHEN nullif(content, '') IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(nullif(content, '')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(nullif(content, ''), i - 1, 1), '[\pL\pN]') THEN upper(substr(nullif(content, ''), i, 1)) ELSE lower(substr(nullif(content, ''), i, 1)) END), '') END AS content_display,
       nullif(term, '') AS term_display,
       channel_grouping,
       CASE WHEN nullif(source_host, '') IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(nullif(source_host, '')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(nullif(source_host, ''), i - 1, 1), '[\pL\pN]') THEN upper(substr(nullif(source_host, ''), i, 1)) ELSE lower(substr(nullif(source_host, ''), i, 1)) END), '') END AS source_host,
       channel_grouping IN ('Paid Search', 'Paid Social', 'Display', 'Video') AS is_paid,
       channel_grouping IN ('Organic Search', 'Organic Social', 'Referral', 'Email', 'Direct') AS is_nonpaid,
       first_seen_ts, last_seen_ts, CAST(first_seen_ts AS DATE) AS first_seen_date,
       CAST(last_seen_ts AS DATE) AS last_seen_date, events_observed, users_observed
FROM c
