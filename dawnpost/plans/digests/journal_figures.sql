-- The line counts and listed time of every journal that is not empty.
-- uses: local_events, resolve_locations, dedupe_completions, local_spans
WITH lines (user_id, report_date, kind, seconds) AS (
    SELECT user_id, reading::DATE, 'event', 0
    FROM local_events JOIN resolve_locations USING (user_id)
    WHERE start_utc > timezone('UTC', timezone(tz, reading::DATE::TIMESTAMP))
    UNION ALL
    SELECT user_id, local_date, 'completion', 0 FROM dedupe_completions
    UNION ALL
    SELECT user_id, local_date, 'activity', sum(seconds) FROM local_spans
    GROUP BY user_id, local_date, activity HAVING sum(seconds) > 6
)
SELECT user_id, report_date, count(*) FILTER (kind = 'event') AS n_events,
       count(*) FILTER (kind = 'completion') AS n_completed,
       count(*) FILTER (kind = 'activity') AS n_activities, sum(seconds)::BIGINT AS shown_seconds
FROM lines
GROUP BY ALL
