-- uses: subscribed_events, run_time
SELECT user_id, calendar_id,
       row_number() OVER (PARTITION BY user_id, calendar_id ORDER BY start_utc, event_id) AS pos,
       event_id, source_pos, start_utc, summary
FROM subscribed_events, run_time
WHERE start_utc >= as_of
QUALIFY pos <= 100
