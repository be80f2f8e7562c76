SELECT user_id, ts_utc, activity, seconds, ts_utc + to_seconds(seconds) AS end_utc,
       min(received_utc) AS received_utc
FROM activity_log
WHERE activity IS NOT NULL AND seconds > 0
GROUP BY user_id, ts_utc, activity, seconds
