-- uses: dedupe_events
SELECT a.user_id, a.calendar_id, a.event_id, a.start_utc, a.summary, count(*) AS n_clashes,
       min(abs(epoch_us(a.start_utc) - epoch_us(b.start_utc))) // 1000000 AS nearest_seconds
FROM dedupe_events a JOIN dedupe_events b USING (user_id)
WHERE NOT a.all_day AND NOT b.all_day
  AND (a.calendar_id <> b.calendar_id OR a.event_id <> b.event_id)
  AND abs(epoch_us(a.start_utc) - epoch_us(b.start_utc)) < 1800000000
GROUP BY ALL
