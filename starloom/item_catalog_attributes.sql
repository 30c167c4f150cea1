WITH d AS (
  SELECT item_key,
         arg_max(item_name, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_name IS NOT NULL AND item_name <> '') AS n,
         arg_max(item_brand, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_brand IS NOT NULL AND item_brand <> '') AS b,
         arg_max(item_variant, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_variant IS NOT NULL AND item_variant <> '') AS v,
         arg_max(item_category, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category IS NOT NULL AND item_category <> '') AS c1,
         arg_max(item_category2, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category2 IS NOT NULL AND item_category2 <> '') AS c2,
         arg_max(item_category3, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category3 IS NOT NULL AND item_category3 <> '') AS c3,
         arg_max(item_category4, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category4 IS NOT NULL AND item_category4 <> '') AS c4,
         arg_max(item_category5, (event_timestamp_utc, event_id, item_index)) FILTER (WHERE item_category5 IS NOT NULL AND item_category5 <> '') AS c5
  FROM {{staged_items}}
  GROUP BY item_key
), levels AS (
  SELECT *, list_filter([trim(c1), trim(c2), trim(c3), trim(c4), trim(c5)], lambda x: x IS NOT NULL AND x <> '') AS lv
  FROM d
)
SELECT item_key, lower(trim(n)) AS name_clean, lower(trim(b)) AS brand_clean, lower(trim(v)) AS variant_clean,
       CASE WHEN len(lv) > 0 THEN array_to_string(lv, ' > ') END AS category_path,
       lv[len(lv)] AS deepest_category
FROM levels
