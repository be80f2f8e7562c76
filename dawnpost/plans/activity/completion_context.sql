-- uses: spans
SELECT c.user_id, completion_id, completed_utc, activity, ts_utc AS activity_start_utc,
       completed_utc < end_utc AS still_running
FROM completions c
LEFT JOIN spans s ON s.user_id = c.user_id
                 AND ts_utc BETWEEN completed_utc - INTERVAL 1 HOUR AND completed_utc
WHERE completed_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.user_id, completion_id
                           ORDER BY ts_utc DESC, seconds DESC, activity) = 1
