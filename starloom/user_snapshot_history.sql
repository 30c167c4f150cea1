WITH ordered AS (
  SELECT pseudo_user_id, user_id, snapshot_date, make_timestamp(last_touch_timestamp) AS updated_at,
         row_number() OVER w AS rn,
         lag(user_id) OVER w AS prev_user_id
  FROM user_snapshots
  WINDOW w AS (PARTITION BY pseudo_user_id ORDER BY last_touch_timestamp, snapshot_date)
), versions AS (
  SELECT pseudo_user_id, updated_at AS valid_from, user_id, snapshot_date
  FROM ordered
  WHERE rn = 1 OR user_id IS DISTINCT FROM prev_user_id
)
SELECT pseudo_user_id, valid_from,
       lead(valid_from) OVER (PARTITION BY pseudo_user_id ORDER BY valid_from, snapshot_date) AS valid_to,
       user_id, snapshot_date,
       lead(valid_from) OVER (PARTITION BY pseudo_user_id ORDER BY valid_from, snapshot_date) IS NULL AS is_current
FROM versions
