SELECT param_transaction_id AS transaction_id, CAST(item_index AS BIGINT) AS item_index, event_id, item_key,
       product_item_id, item_price, item_quantity, item_revenue
FROM {{staged_items}}
WHERE event_name = 'purchase' AND param_transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY param_transaction_id, item_index
                           ORDER BY event_timestamp_utc DESC, event_id DESC) = 1
