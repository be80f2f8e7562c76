-- uses: dedupe_events, day_bounds
SELECT user_id, calendar_id, event_id, start_utc, summary
FROM dedupe_events JOIN day_bounds USING (user_id)
WHERE d1 < start_utc AND start_utc < d2
