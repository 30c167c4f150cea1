WITH daily AS {{staged_events}},
intraday AS {{staged_intraday}},
daily_dates AS (
  SELECT DISTINCT CAST(strptime(table_suffix, '%Y%m%d') AS DATE) AS d
  FROM web_events
  WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND table_suffix >= '20250101'
),
rows AS (
  SELECT * FROM daily
  UNION ALL
  SELECT * FROM intraday WHERE event_date_dt NOT IN (SELECT d FROM daily_dates)
)
SELECT event_id, event_date_dt, event_timestamp_utc, event_name, user_pseudo_id, user_id, ga_session_id,
       ga_session_number, param_transaction_id, param_currency, page_location, page_title, page_referrer,
       traffic_campaign, traffic_term, traffic_content, traffic_source_source, traffic_source_medium,
       device_category, device_operating_system, device_web_browser, geo_country, geo_region, geo_city,
       ecommerce_purchase_revenue, ecommerce_refund_value, platform, stream_id, table_suffix
FROM rows
