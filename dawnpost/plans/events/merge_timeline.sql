-- uses: upcoming_events, weather_events, day_bounds
SELECT user_id, calendar_id, event_id, start_utc, summary
FROM upcoming_events JOIN day_bounds USING (user_id)
UNION ALL
SELECT user_id, NULL, kind, start_utc, summary FROM weather_events
