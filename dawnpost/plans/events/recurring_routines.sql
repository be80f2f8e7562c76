-- uses: local_events
SELECT user_id, summary, isodow(reading) AS weekday, strftime(reading, '%H:%M') AS local_time,
       count(DISTINCT reading::DATE) AS n_dates,
       min(reading::DATE) AS first_date, max(reading::DATE) AS last_date,
       (last_date - first_date) // 7 + 1 - n_dates AS n_skipped
FROM local_events
WHERE NOT all_day AND summary IS NOT NULL
GROUP BY user_id, summary, weekday, local_time
HAVING n_dates >= 3
