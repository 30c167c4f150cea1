SELECT pseudo_user_id, user_id, make_timestamp(first_touch_timestamp) AS first_touch_ts,
       make_timestamp(last_touch_timestamp) AS last_touch_ts, snapshot_date,
       CAST(len(audiences) AS BIGINT) AS audience_count, predictions.purchase_score_7d AS purchase_score_7d
FROM user_snapshots
QUALIFY row_number() OVER (PARTITION BY pseudo_user_id
                           ORDER BY snapshot_date DESC, last_touch_timestamp DESC) = 1
