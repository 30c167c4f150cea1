WITH lines AS (
  SELECT *
  FROM {{staged_items}}
  WHERE event_name = 'purchase' AND param_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY param_transaction_id, item_index
                             ORDER BY event_timestamp_utc DESC, event_id DESC) = 1
), dim AS (
  SELECT item_key,
         arg_max(item_name, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_name IS NOT NULL AND item_name <> '') AS d_name,
         arg_max(item_brand, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_brand IS NOT NULL AND item_brand <> '') AS d_brand,
         arg_max(item_variant, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_variant IS NOT NULL AND item_variant <> '') AS d_variant,
         arg_max(item_category, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category IS NOT NULL AND item_category <> '') AS d_c1,
         arg_max(item_category2, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category2 IS NOT NULL AND item_category2 <> '') AS d_c2,
         arg_max(item_category3, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category3 IS NOT NULL AND item_category3 <> '') AS d_c3,
         arg_max(item_category4, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category4 IS NOT NULL AND item_category4 <> '') AS d_c4,
         arg_max(item_category5, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category5 IS NOT NULL AND item_category5 <> '') AS d_c5
  FROM {{staged_items}}
  GROUP BY item_key
), refunds AS (
  SELECT param_transaction_id AS transaction_id, item_key,
         CAST(sum(item_quantity) AS BIGINT) AS refunded_quantity, sum(item_revenue) AS refunded_revenue
  FROM {{staged_items}}
  WHERE event_name = 'refund' AND param_transaction_id IS NOT NULL
  GROUP BY 1, 2
), j AS (
  SELECT l.*, d.*, r.refunded_quantity, r.refunded_revenue,
         CASE WHEN l.item_quantity IS NULL THEN NULL
              ELSE greatest(l.item_quantity - coalesce(r.refunded_quantity, 0), 0) END AS net_qty,
         l.item_revenue - coalesce(r.refunded_revenue, 0) AS net_rev
  FROM lines l
  LEFT JOIN refunds r ON r.transaction_id = l.param_transaction_id AND r.item_key = l.item_key
  LEFT JOIN dim d ON d.item_key = l.item_key
)
SELECT md5(concat_ws('-', param_transaction_id, CAST(item_index AS VARCHAR))) AS order_item_key,
       md5(param_transaction_id) AS order_key,
       md5(coalesce(user_pseudo_id, '_dbt_utils_surrogate_key_null_')) AS user_key,
       md5(concat_ws('-', coalesce(user_pseudo_id, '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(ga_session_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS session_key,
       md5(CAST(CAST(event_timestamp_utc AS DATE) AS VARCHAR)) AS date_key,
       md5(concat_ws('-', lower(coalesce(device_category, '')), lower(coalesce(device_operating_system, '')),
                          lower(coalesce(device_operating_system_version, '')), lower(coalesce(device_web_browser, '')),
                          lower(coalesce(device_web_browser_version, '')))) AS device_key,
       md5(concat_ws('-', lower(coalesce(geo_country, '')), lower(coalesce(geo_region, '')),
                          lower(coalesce(geo_city, '')))) AS geo_key,
       md5(concat_ws('-',
         lower(regexp_replace(coalesce(traffic_source_source, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_source_medium, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_campaign, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_content, ''), '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(coalesce(traffic_term, ''), '^\s+|\s+$', '', 'g')))) AS traffic_key,
       param_transaction_id AS transaction_id, user_pseudo_id, ga_session_id, param_currency AS currency,
       event_timestamp_utc AS order_ts, CAST(event_timestamp_utc AS DATE) AS order_date,
       item_key, product_item_id,
       coalesce(d_name, item_name) AS item_name, coalesce(d_brand, item_brand) AS item_brand,
       coalesce(d_variant, item_variant) AS item_variant, coalesce(d_c1, item_category) AS item_category1,
       coalesce(d_c2, item_category2) AS item_category2, coalesce(d_c3, item_category3) AS item_category3,
       coalesce(d_c4, item_category4) AS item_category4, coalesce(d_c5, item_category5) AS item_category5,
       CAST(item_index AS BIGINT) AS item_index, item_price, item_quantity, item_revenue,
       refunded_quantity AS refunded_item_quantity, refunded_revenue AS refunded_item_revenue,
       net_qty AS net_item_quantity, net_rev AS net_item_revenue,
       greatest(coalesce(item_price, 0) * coalesce(item_quantity, 0) - coalesce(item_revenue, 0), 0) AS item_discount_value,
       CASE WHEN item_quantity IS NULL OR item_quantity = 0 THEN NULL ELSE item_revenue / item_quantity END AS purchase_unit_price,
       CASE WHEN net_qty IS NULL OR net_qty = 0 THEN NULL ELSE net_rev / net_qty END AS effective_unit_price,
       item_coupon, item_affiliation
FROM j
