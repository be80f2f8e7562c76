-- uses: dedupe_events, day_bounds, run_time
SELECT user_id, calendar_id, event_id, start_utc, summary
FROM dedupe_events JOIN day_bounds USING (user_id), run_time
WHERE as_of < start_utc AND start_utc < d1
