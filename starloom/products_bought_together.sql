WITH lines AS (
  SELECT DISTINCT order_key, product_item_id AS item FROM {{query:fact_order_item}}
), counts AS (
  SELECT item, count(*) AS n FROM lines GROUP BY 1
), pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together
  FROM lines a JOIN lines b ON a.order_key = b.order_key AND encode(a.item) < encode(b.item) GROUP BY 1, 2
)
SELECT item_a, item_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_key) FROM lines) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.item = item_a JOIN counts b ON b.item = item_b
