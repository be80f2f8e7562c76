-- uses: local_events
SELECT user_id, calendar_id, event_id, reading::DATE AS local_date, summary,
       strftime(reading, '%I:%M %p') AS time_label
FROM local_events
