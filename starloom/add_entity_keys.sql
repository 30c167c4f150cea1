SELECT event_id,
       md5(coalesce(CAST(event_date_dt AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS date_key,
       md5(coalesce(user_pseudo_id, '_dbt_utils_surrogate_key_null_')) AS user_key,
       md5(concat_ws('-', coalesce(user_pseudo_id, '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(ga_session_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS session_key,
       {{page_key:page_location}} AS page_key
FROM {{staged_events}}
