WITH users AS (
  SELECT user_pseudo_id,
         last_value(user_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp_utc, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS user_id
  FROM {{staged_events}}
  WHERE user_pseudo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp_utc DESC, event_id DESC) = 1
), orders AS (
  SELECT user_pseudo_id, count(*) AS n, sum(net_revenue) AS net
  FROM {{query:fact_order}}
  GROUP BY user_pseudo_id
)
SELECT u.user_id, count(DISTINCT u.user_pseudo_id) AS clients,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS orders, coalesce(sum(o.net), 0) AS net_revenue
FROM users u LEFT JOIN orders o ON o.user_pseudo_id = u.user_pseudo_id
WHERE u.user_id IS NOT NULL
GROUP BY u.user_id
