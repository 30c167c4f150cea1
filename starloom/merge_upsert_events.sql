WITH target AS {{staged_events_before:20250215}},
batch AS {{staged_events_from:20250215}}
SELECT event_id, event_date_dt, event_timestamp_utc, event_name, user_pseudo_id, user_id, ga_session_id, ga_session_number, param_transaction_id, param_currency, page_location, page_title, page_referrer, traffic_campaign, traffic_term, traffic_content, traffic_source_source, traffic_source_medium, device_category, device_operating_system, device_web_browser, geo_country, geo_region, geo_city, ecommerce_purchase_revenue, ecommerce_refund_value, platform, stream_id, table_suffix
FROM target WHERE event_id NOT IN (SELECT event_id FROM batch)
UNION ALL
SELECT event_id, event_date_dt, event_timestamp_utc, event_name, user_pseudo_id, user_id, ga_session_id, ga_session_number, param_transaction_id, param_currency, page_location, page_title, page_referrer, traffic_campaign, traffic_term, traffic_content, traffic_source_source, traffic_source_medium, device_category, device_operating_system, device_web_browser, geo_country, geo_region, geo_city, ecommerce_purchase_revenue, ecommerce_refund_value, platform, stream_id, table_suffix
FROM batch
