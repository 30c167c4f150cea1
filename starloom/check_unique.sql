SELECT pseudo_user_id, count(*) AS occurrences
FROM user_snapshots
WHERE pseudo_user_id IS NOT NULL
GROUP BY pseudo_user_id
HAVING count(*) > 1
