WITH active AS (
  SELECT DISTINCT user_pseudo_id, date_trunc('week', CAST(event_timestamp_utc AS DATE)) AS week
  FROM {{staged_events}} WHERE user_pseudo_id IS NOT NULL
), cohorts AS (
  SELECT user_pseudo_id, date_trunc('week', first_seen_date) AS cohort_week FROM {{query:dim_user}}
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_clients FROM cohorts GROUP BY 1
), bought AS (
  SELECT cohort_week, date_trunc('week', order_date) AS week, count(*) AS orders, sum(revenue) AS revenue
  FROM {{query:fact_order}} JOIN cohorts USING (user_pseudo_id) GROUP BY 1, 2
), returned AS (
  SELECT cohort_week, week, count(*) AS active_clients FROM active JOIN cohorts USING (user_pseudo_id) GROUP BY 1, 2
)
SELECT CAST(r.cohort_week AS DATE) AS cohort_week, CAST(date_diff('day', r.cohort_week, r.week) // 7 AS BIGINT) AS weeks_since,
       cohort_clients, active_clients, active_clients / cohort_clients AS retention, coalesce(b.orders, 0) AS orders,
       coalesce(b.revenue, 0) AS revenue
FROM returned r JOIN sizes USING (cohort_week) LEFT JOIN bought b ON b.cohort_week = r.cohort_week AND b.week = r.week
