-- uses: merge_timeline, day_bounds, run_time
WITH entries AS (
    SELECT DISTINCT user_id, tz, start_utc, summary,
           CASE WHEN as_of < start_utc AND start_utc < d1 THEN 'today'
                WHEN d1 < start_utc AND start_utc < d2 THEN 'tomorrow' END AS section
    FROM merge_timeline JOIN day_bounds USING (user_id), run_time
)
SELECT user_id, section,
       row_number() OVER (PARTITION BY user_id, section ORDER BY start_utc, summary NULLS LAST) AS pos,
       start_utc, strftime(timezone(tz, timezone('UTC', start_utc)), '%I:%M %p') AS time_label, summary
FROM entries
WHERE section IS NOT NULL
