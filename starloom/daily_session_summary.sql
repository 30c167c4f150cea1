WITH s AS (
  SELECT user_pseudo_id, ga_session_id,
         CAST(min(event_timestamp_utc) AS DATE) AS session_start_date,
         count(*) FILTER (WHERE event_name = 'page_view') AS pageviews,
         sum(engagement_time_msec) AS engagement,
         count(*) FILTER (WHERE event_name IN ('purchase', 'generate_lead', 'sign_up')) AS conversions,
         coalesce(sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce_purchase_revenue, 0) END), 0) AS revenue
  FROM {{staged_events}}
  WHERE ga_session_id IS NOT NULL
  GROUP BY user_pseudo_id, ga_session_id
)
SELECT session_start_date, count(*) AS sessions,
       count(*) FILTER (WHERE engagement >= 10000 OR pageviews >= 2 OR conversions > 0) AS engaged_sessions,
       sum(revenue) AS revenue
FROM s
GROUP BY session_start_date
