WITH latest AS (
  SELECT param_transaction_id AS transaction_id, CAST(event_timestamp_utc AS DATE) AS order_date,
         coalesce(ecommerce_purchase_revenue, 0) AS revenue
  FROM {{staged_events}}
  WHERE event_name = 'purchase' AND param_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY param_transaction_id
                             ORDER BY event_timestamp_utc DESC, event_id DESC) = 1
), lines AS (
  SELECT param_transaction_id AS transaction_id, item_revenue
  FROM {{staged_items}}
  WHERE event_name = 'purchase' AND param_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY param_transaction_id, item_index
                             ORDER BY event_timestamp_utc DESC, event_id DESC) = 1
), rollup AS (
  SELECT transaction_id, sum(item_revenue) AS items_revenue FROM lines GROUP BY 1
), refunds AS (
  SELECT e.transaction_id, coalesce(e.event_total, l.line_revenue) AS refund_value
  FROM (SELECT param_transaction_id AS transaction_id, sum(ecommerce_refund_value) AS event_total
        FROM {{staged_events}} WHERE event_name = 'refund' AND param_transaction_id IS NOT NULL GROUP BY 1) e
  LEFT JOIN (SELECT param_transaction_id AS transaction_id, sum(item_revenue) AS line_revenue
             FROM {{staged_items}} WHERE event_name = 'refund' AND param_transaction_id IS NOT NULL GROUP BY 1) l
  USING (transaction_id)
)
SELECT order_date, count(*) AS orders,
       count(*) FILTER (WHERE coalesce(refund_value, 0) > 0) AS refunded_orders,
       sum(revenue) AS revenue, sum(revenue - coalesce(refund_value, 0)) AS net_revenue,
       count(*) FILTER (WHERE abs(coalesce(items_revenue, 0) - revenue) > 0.01) AS mismatched_orders
FROM latest LEFT JOIN rollup USING (transaction_id) LEFT JOIN refunds USING (transaction_id)
GROUP BY order_date
