SELECT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, table_suffix,
       {{text:page_location}} AS page_location,
       {{text:page_title}} AS page_title,
       {{text:engagement_time_msec}} AS engagement_time_msec,
       {{text:value}} AS value
FROM web_events
