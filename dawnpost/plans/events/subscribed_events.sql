-- uses: union_calendars, normalize_starts
SELECT user_id, calendar_id, event_id, source_pos, start_utc, all_day, summary
FROM union_calendars JOIN normalize_starts USING (user_id, calendar_id, event_id)
WHERE start_utc IS NOT NULL
