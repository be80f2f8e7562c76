-- uses: dedupe_events
WITH worded AS (
    SELECT *, list_distinct(regexp_extract_all(
               translate(summary, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[\p{L}\p{Nd}]+')) AS words,
           row_number() OVER (PARTITION BY user_id, start_utc ORDER BY source_pos, event_id) AS place
    FROM dedupe_events
)
SELECT user_id, a.calendar_id, a.event_id,
       b.calendar_id AS match_calendar_id, b.event_id AS match_event_id,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM worded a JOIN worded b USING (user_id, start_utc)
WHERE b.place < a.place AND len(a.words) > 0 AND len(b.words) > 0 AND similarity >= 0.6
QUALIFY row_number() OVER (PARTITION BY user_id, a.calendar_id, a.event_id
                           ORDER BY similarity DESC, b.place) = 1
