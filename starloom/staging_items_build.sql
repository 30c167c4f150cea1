SELECT event_id, CAST(item_index AS BIGINT) AS item_index, event_item_key, item_key, product_item_id, event_name,
       user_pseudo_id, event_date_dt, event_timestamp_utc, item_name, item_variant, item_brand, item_category,
       item_price, item_quantity, item_revenue, item_refund, param_transaction_id, param_currency
FROM {{staged_items}}
