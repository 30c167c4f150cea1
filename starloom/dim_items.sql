SELECT item_key,
       arg_max(product_item_id, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE product_item_id IS NOT NULL AND product_item_id <> '') AS product_item_id,
       arg_max(item_name, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_name IS NOT NULL AND item_name <> '') AS item_name_latest,
       arg_max(item_variant, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_variant IS NOT NULL AND item_variant <> '') AS item_variant_latest,
       arg_max(item_brand, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_brand IS NOT NULL AND item_brand <> '') AS item_brand_latest,
       arg_max(item_category, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category IS NOT NULL AND item_category <> '') AS item_category,
       arg_max(item_category2, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category2 IS NOT NULL AND item_category2 <> '') AS item_category2,
       arg_max(item_category3, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category3 IS NOT NULL AND item_category3 <> '') AS item_category3,
       arg_max(item_category4, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category4 IS NOT NULL AND item_category4 <> '') AS item_category4,
       arg_max(item_category5, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category5 IS NOT NULL AND item_category5 <> '') AS item_category5,
       min(event_timestamp_utc) AS first_seen_ts,
       max(event_timestamp_utc) AS last_seen_ts,
       count(*) AS observed_item_rows,
       min(item_price) AS min_observed_price,
       max(item_price) AS max_observed_price,
       avg(item_price) AS avg_observed_price,
       max(event_timestamp_utc) >= TIMESTAMP '2025-03-02 00:00:00' - INTERVAL 180 DAY AS is_active_recent
FROM {{staged_items}}
GROUP BY item_key
