WITH touches AS (
  SELECT o.order_key, o.revenue, t.session_start_ts, t.ga_session_id, coalesce(t.session_channel, 'Unassigned') AS channel,
         coalesce(t.campaign, '') AS campaign
  FROM {{query:fact_order}} o
  LEFT JOIN {{session_traffic}} t ON t.user_pseudo_id = o.user_pseudo_id AND t.session_start_ts <= o.order_ts
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY order_key) AS n,
         row_number() OVER (PARTITION BY order_key ORDER BY session_start_ts, ga_session_id) AS from_first,
         row_number() OVER (PARTITION BY order_key ORDER BY channel = 'Direct', session_start_ts DESC, ga_session_id DESC) AS from_last
  FROM touches
)
SELECT channel, campaign, count(*) FILTER (WHERE from_last = 1) AS last_touch_orders,
       coalesce(sum(revenue) FILTER (WHERE from_first = 1), 0) AS first_touch_revenue,
       coalesce(sum(revenue) FILTER (WHERE from_last = 1), 0) AS last_touch_revenue, sum(revenue / n) AS linear_revenue
FROM ranked
GROUP BY 1, 2
