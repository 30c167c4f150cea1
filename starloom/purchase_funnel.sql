WITH ev AS (
  SELECT user_pseudo_id, ga_session_id, event_name, event_timestamp_utc AS t
  FROM {{staged_events}} WHERE ga_session_id IS NOT NULL
), viewed AS (
  SELECT user_pseudo_id, ga_session_id, min(t) AS t FROM ev WHERE event_name = 'view_item' GROUP BY 1, 2
), added AS (
  SELECT e.user_pseudo_id, e.ga_session_id, min(e.t) AS t
  FROM ev e JOIN viewed p ON p.user_pseudo_id IS NOT DISTINCT FROM e.user_pseudo_id AND p.ga_session_id = e.ga_session_id AND e.t >= p.t
  WHERE e.event_name = 'add_to_cart' GROUP BY 1, 2
), checked_out AS (
  SELECT e.user_pseudo_id, e.ga_session_id, min(e.t) AS t
  FROM ev e JOIN added p ON p.user_pseudo_id IS NOT DISTINCT FROM e.user_pseudo_id AND p.ga_session_id = e.ga_session_id AND e.t >= p.t
  WHERE e.event_name = 'begin_checkout' GROUP BY 1, 2
), purchased AS (
  SELECT e.user_pseudo_id, e.ga_session_id, min(e.t) AS t
  FROM ev e JOIN checked_out p ON p.user_pseudo_id IS NOT DISTINCT FROM e.user_pseudo_id AND p.ga_session_id = e.ga_session_id AND e.t >= p.t
  WHERE e.event_name = 'purchase' GROUP BY 1, 2
)
SELECT s.session_start_date, s.device_category, count(*) AS sessions, count(v.t) AS viewed, count(a.t) AS added,
       count(c.t) AS checked_out, count(p.t) AS purchased
FROM {{query:fact_sessions}} s
LEFT JOIN viewed v ON v.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND v.ga_session_id = s.ga_session_id
LEFT JOIN added a ON a.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND a.ga_session_id = s.ga_session_id
LEFT JOIN checked_out c ON c.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND c.ga_session_id = s.ga_session_id
LEFT JOIN purchased p ON p.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND p.ga_session_id = s.ga_session_id
GROUP BY 1, 2
