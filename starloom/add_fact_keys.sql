SELECT event_id, CAST(item_index AS BIGINT) AS item_index,
       md5(param_transaction_id) AS order_key,
       md5(concat_ws('-', param_transaction_id, CAST(item_index AS VARCHAR))) AS order_item_key
FROM {{staged_items}}
WHERE event_name = 'purchase' AND param_transaction_id IS NOT NULL
