-- uses: local_events
SELECT user_id, calendar_id, event_id, reading::DATE AS local_date, start_utc, summary,
       row_number() OVER (PARTITION BY user_id, reading::DATE
                          ORDER BY start_utc, summary NULLS LAST) AS pos
FROM local_events
