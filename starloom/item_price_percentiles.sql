SELECT item_key, quantile_cont(item_price, 0.5) AS p50_price, quantile_cont(item_price, 0.9) AS p90_price
FROM {{staged_items}}
WHERE item_price IS NOT NULL
GROUP BY item_key
