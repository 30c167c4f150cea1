WITH counts AS (
  SELECT event_name, event_date_dt, count(*) AS events FROM {{staged_events}} WHERE event_date_dt IS NOT NULL GROUP BY 1, 2
), dates AS (
  SELECT CAST(unnest(generate_series(min(event_date_dt), max(event_date_dt), INTERVAL 1 DAY)) AS DATE) AS event_date_dt FROM counts
), grid AS (
  SELECT d.event_date_dt, n.event_name, coalesce(c.events, 0) AS events
  FROM dates d CROSS JOIN (SELECT DISTINCT event_name FROM counts) n
  LEFT JOIN counts c ON c.event_name = n.event_name AND c.event_date_dt = d.event_date_dt
), known AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(events) OVER w END AS expected_events,
         CASE WHEN count(*) OVER w = 7 THEN stddev_pop(events) OVER w END AS deviation
  FROM grid
  WINDOW w AS (PARTITION BY event_name ORDER BY event_date_dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT event_date_dt, event_name, events, expected_events, deviation,
       abs(events - expected_events) > 3 * deviation AS is_anomaly
FROM known
