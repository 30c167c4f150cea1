SELECT param_transaction_id AS transaction_id, item_key,
       CAST(sum(item_quantity) AS BIGINT) AS refunded_quantity,
       sum(item_revenue) AS refunded_revenue
FROM {{staged_items}}
WHERE event_name = 'refund' AND param_transaction_id IS NOT NULL
GROUP BY 1, 2
