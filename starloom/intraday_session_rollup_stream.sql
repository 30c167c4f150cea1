SELECT user_pseudo_id, ga_session_id,
       min(event_timestamp_utc) AS session_start_ts,
       max(event_timestamp_utc) AS session_end_ts,
       count(*) AS events,
       count(*) FILTER (WHERE event_name = 'page_view') AS pageviews,
       CAST(sum(engagement_time_msec) AS BIGINT) AS engagement_time_ms,
       count(*) FILTER (WHERE event_name IN ('purchase', 'generate_lead', 'sign_up')) AS conversions,
       count(DISTINCT CASE WHEN event_name = 'purchase' AND param_transaction_id <> ''
                           THEN param_transaction_id END) AS transactions,
       coalesce(sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce_purchase_revenue, 0) END), 0) AS revenue
FROM {{staged_intraday}}
WHERE ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id
