SELECT event_date_dt, product_item_id,
       count(*) FILTER (WHERE event_name = 'view_item') AS item_views,
       CAST(coalesce(sum(item_quantity) FILTER (WHERE event_name = 'add_to_cart'), 0) AS BIGINT) AS cart_adds,
       CAST(coalesce(sum(item_quantity) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS purchased_quantity,
       coalesce(sum(item_revenue) FILTER (WHERE event_name = 'purchase'), 0) AS purchase_revenue,
       CAST(coalesce(sum(item_quantity) FILTER (WHERE event_name = 'refund'), 0) AS BIGINT) AS refunded_quantity
FROM {{staged_items}}
GROUP BY 1, 2
