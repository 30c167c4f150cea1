SELECT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, table_suffix,
       md5(concat_ws('-',
         coalesce(user_pseudo_id, '_dbt_utils_surrogate_key_null_'),
         coalesce(event_name, '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(event_timestamp AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(event_bundle_sequence_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(stream_id, '_dbt_utils_surrogate_key_null_'),
         CAST(coalesce(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value, -1) AS VARCHAR)
       )) AS event_id
FROM web_events
