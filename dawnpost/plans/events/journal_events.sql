-- uses: local_events, day_bounds
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY start_utc, summary NULLS LAST) AS pos,
       start_utc, strftime(reading, '%I:%M %p') AS time_label, summary
FROM local_events JOIN day_bounds USING (user_id)
WHERE d0 < start_utc AND start_utc < d1
