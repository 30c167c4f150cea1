SELECT transaction_id, count(*) AS line_items, count(DISTINCT product_item_id) AS distinct_items,
       CAST(sum(item_quantity) AS BIGINT) AS items_quantity, sum(item_revenue) AS items_revenue
FROM (
  SELECT param_transaction_id AS transaction_id, product_item_id, item_quantity, item_revenue
  FROM {{staged_items}}
  WHERE event_name = 'purchase' AND param_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY param_transaction_id, item_index
                             ORDER BY event_timestamp_utc DESC, event_id DESC) = 1
)
GROUP BY 1
