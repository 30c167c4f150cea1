SELECT item_id, item_name, item_variant,
       md5(concat_ws('-',
         coalesce(item_id, '_dbt_utils_surrogate_key_null_'),
         coalesce(item_name, '_dbt_utils_surrogate_key_null_'),
         coalesce(item_variant, '_dbt_utils_surrogate_key_null_'))) AS item_key
FROM (
  SELECT DISTINCT it.item_id AS item_id, it.item_name AS item_name, it.item_variant AS item_variant
  FROM (SELECT unnest(items) AS it FROM web_events)
  WHERE it.item_id IS NOT NULL
)
