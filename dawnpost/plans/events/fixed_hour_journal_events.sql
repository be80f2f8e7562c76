-- The journal's events when days are half-open and all-day events start at a fixed hour.
-- uses: union_calendars, normalize_starts, day_bounds
WITH entries AS (
    SELECT DISTINCT user_id, tz, fixed_start_utc AS start_utc, summary
    FROM union_calendars JOIN normalize_starts USING (user_id, calendar_id, event_id)
    JOIN day_bounds USING (user_id)
    WHERE d0 <= fixed_start_utc AND fixed_start_utc < d1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY start_utc, summary NULLS LAST) AS pos,
       start_utc, strftime(timezone(tz, timezone('UTC', start_utc)), '%I:%M %p') AS time_label, summary
FROM entries
