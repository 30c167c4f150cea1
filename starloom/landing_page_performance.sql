WITH ev AS (
  SELECT * FROM {{staged_events}} WHERE ga_session_id IS NOT NULL
), landing AS (
  SELECT user_pseudo_id, ga_session_id, page_location AS lp_location
  FROM ev
  WHERE event_name = 'page_view'
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp_utc, event_id) = 1
), s AS (
  SELECT user_pseudo_id, ga_session_id,
         count(*) FILTER (WHERE event_name = 'page_view') AS pageviews,
         sum(engagement_time_msec) AS engagement,
         count(*) FILTER (WHERE event_name IN ('purchase', 'generate_lead', 'sign_up')) AS conversions,
         coalesce(sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce_purchase_revenue, 0) END), 0) AS revenue
  FROM ev GROUP BY 1, 2
), j AS (
  SELECT s.*, {{page_key:lp_location}} AS landing_page_key, {{url_path:lp_location}} AS page_path,
         coalesce(engagement >= 10000 OR pageviews >= 2 OR conversions > 0, false) AS engaged
  FROM s JOIN landing l ON l.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND l.ga_session_id = s.ga_session_id
  WHERE lp_location IS NOT NULL
)
SELECT landing_page_key, any_value(page_path) AS page_path, count(*) AS sessions,
       count(*) FILTER (WHERE engaged) AS engaged_sessions,
       count(*) FILTER (WHERE NOT engaged) AS other_sessions,
       sum(conversions) AS conversions, sum(revenue) AS revenue
FROM j
GROUP BY landing_page_key
