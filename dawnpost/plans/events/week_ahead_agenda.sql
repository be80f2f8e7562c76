-- uses: local_events, day_bounds, run_time
SELECT user_id, reading::DATE AS event_date,
       row_number() OVER (PARTITION BY user_id, reading::DATE
                          ORDER BY start_utc, summary NULLS LAST) AS pos,
       start_utc, all_day, strftime(reading, '%I:%M %p') AS time_label, summary
FROM local_events JOIN day_bounds USING (user_id), run_time
WHERE start_utc >= as_of AND reading::DATE <= local_date + 6
