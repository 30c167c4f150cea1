WITH ev AS (
  SELECT event_id, event_name, event_date_dt, event_params, user_properties FROM {{staged_events}}
), entries AS (
  SELECT 'event_params' AS source, event_id, event_name, event_date_dt, unnest(event_params) AS p FROM ev
  UNION ALL
  SELECT 'user_properties', event_id, event_name, event_date_dt, unnest(user_properties) FROM ev
), held AS (
  SELECT source, event_id, event_name, event_date_dt, p.key AS param_key, count(*) AS n, count(p.value.string_value) AS s,
         count(p.value.int_value) AS i, count(p.value.float_value) AS f, count(p.value.double_value) AS d
  FROM entries WHERE p IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT event_name, count(*) AS total FROM ev GROUP BY 1
)
SELECT source, h.event_name, param_key, count(*) AS events, count(*) / any_value(total) AS share,
       count(*) FILTER (n > 1) AS repeated_events, count(*) FILTER (s > 0) AS string_events, count(*) FILTER (i > 0) AS int_events,
       count(*) FILTER (f > 0) AS float_events, count(*) FILTER (d > 0) AS double_events,
       min(event_date_dt) AS first_date, max(event_date_dt) AS last_date
FROM held h JOIN totals t ON t.event_name IS NOT DISTINCT FROM h.event_name
GROUP BY 1, 2, 3
