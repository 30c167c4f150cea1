SELECT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, table_suffix,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
       list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ga_session_number,
       list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS transaction_id,
       list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency
FROM web_events
