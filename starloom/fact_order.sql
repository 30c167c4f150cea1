WITH latest AS (
  SELECT *
  FROM {{staged_events}}
  WHERE event_name = 'purchase' AND param_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY param_transaction_id
                             ORDER BY event_timestamp_utc DESC, event_id DESC) = 1
), lines AS (
  SELECT param_transaction_id AS transaction_id, product_item_id, item_quantity, item_revenue
  FROM {{staged_items}}
  WHERE event_name = 'purchase' AND param_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY param_transaction_id, item_index
                             ORDER BY event_timestamp_utc DESC, event_id DESC) = 1
), rollup AS (
  SELECT transaction_id, count(*) AS line_items, count(DISTINCT product_item_id) AS distinct_items,
         CAST(sum(item_quantity) AS BIGINT) AS items_quantity, sum(item_revenue) AS items_revenue
  FROM lines GROUP BY 1
), refund_events AS (
  SELECT param_transaction_id AS transaction_id, sum(ecommerce_refund_value) AS event_total
  FROM {{staged_events}}
  WHERE event_name = 'refund' AND param_transaction_id IS NOT NULL
  GROUP BY 1
), refund_lines AS (
  SELECT param_transaction_id AS transaction_id, sum(item_revenue) AS line_revenue,
         CAST(sum(item_quantity) AS BIGINT) AS qty
  FROM {{staged_items}}
  WHERE event_name = 'refund' AND param_transaction_id IS NOT NULL
  GROUP BY 1
), refunds AS (
  SELECT e.transaction_id, coalesce(event_total, line_revenue) AS refund_value, qty AS refunded_items_qty
  FROM refund_events e LEFT JOIN refund_lines USING (transaction_id)
), joined AS (
  SELECT l.param_transaction_id AS transaction_id, l.*, r.line_items, r.distinct_items, r.items_quantity,
         r.items_revenue, f.refund_value, f.refunded_items_qty,
         coalesce(l.ecommerce_purchase_revenue, 0) AS rev
  FROM latest l
  LEFT JOIN rollup r ON r.transaction_id = l.param_transaction_id
  LEFT JOIN refunds f ON f.transaction_id = l.param_transaction_id
)
SELECT md5(coalesce(transaction_id, '_dbt_utils_surrogate_key_null_')) AS order_key,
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
       transaction_id, user_pseudo_id, ga_session_id, param_currency AS currency,
       event_timestamp_utc AS order_ts, CAST(event_timestamp_utc AS DATE) AS order_date,
       rev AS revenue, coalesce(ecommerce_tax_value, 0) AS tax, coalesce(ecommerce_shipping_value, 0) AS shipping,
       line_items, distinct_items, items_quantity, items_revenue, refund_value, refunded_items_qty,
       rev - coalesce(refund_value, 0) AS net_revenue,
       CASE WHEN items_quantity IS NULL OR items_quantity = 0 THEN NULL ELSE rev / items_quantity END AS avg_item_price,
       abs(coalesce(items_revenue, 0) - rev) > 0.01 AS revenue_mismatch_flag,
       coalesce(refund_value, 0) > 0 AS has_refund_flag,
       param_coupon AS order_coupon, param_affiliation AS order_affiliation, shipping_tier
FROM joined
