WITH ev AS (
  SELECT * FROM {{staged_events}} WHERE ga_session_id IS NOT NULL
), first_touch AS (
  SELECT user_pseudo_id, ga_session_id,
         lower(regexp_replace(coalesce(traffic_source_source, ''), '^\s+|\s+$', '', 'g')) AS source, lower(regexp_replace(coalesce(traffic_source_medium, ''), '^\s+|\s+$', '', 'g')) AS medium,
         lower(regexp_replace(coalesce(traffic_campaign, ''), '^\s+|\s+$', '', 'g')) AS campaign, lower(regexp_replace(coalesce(traffic_term, ''), '^\s+|\s+$', '', 'g')) AS term
  FROM ev
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp_utc, event_id) = 1
), s AS (
  SELECT user_pseudo_id, ga_session_id,
         CAST(min(event_timestamp_utc) AS DATE) AS session_start_date,
         count(*) FILTER (WHERE event_name = 'page_view') AS pageviews,
         sum(engagement_time_msec) AS engagement,
         count(*) FILTER (WHERE event_name IN ('purchase', 'generate_lead', 'sign_up')) AS conversions,
         count(DISTINCT CASE WHEN event_name = 'purchase' AND param_transaction_id <> ''
                             THEN param_transaction_id END) AS transactions,
         coalesce(sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce_purchase_revenue, 0) END), 0) AS revenue
  FROM ev GROUP BY 1, 2
), h AS (
  SELECT s.*, f.source, f.medium, f.campaign, f.term, CASE WHEN regexp_matches(source, '^(?:https?://)?([^/]+)') THEN regexp_extract(source, '^(?:https?://)?([^/]+)', 1) ELSE source END AS source_host
  FROM s JOIN first_touch f ON f.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND f.ga_session_id = s.ga_session_id
), c AS (
  SELECT *, {{channel_rules}} AS channel_grouping,
         coalesce(engagement >= 10000 OR pageviews >= 2 OR conversions > 0, false) AS engaged
  FROM h
)
SELECT session_start_date, channel_grouping, count(*) AS sessions, count(*) FILTER (WHERE engaged) AS engaged_sessions,
       CAST(sum(conversions) AS BIGINT) AS conversions, CAST(sum(transactions) AS BIGINT) AS transactions,
       sum(revenue) AS revenue
FROM c
GROUP BY 1, 2
