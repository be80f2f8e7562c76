-- uses: local_events, local_completions, local_spans
WITH records (user_id, day, kind, activity, seconds) AS (
    SELECT user_id, local_date, 'span', activity, seconds FROM local_spans
    UNION ALL
    SELECT user_id, local_date, 'completion', NULL, 0 FROM local_completions
    UNION ALL
    SELECT user_id, reading::DATE, 'event', NULL, 0 FROM local_events
),
weighed AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start,
           sum(seconds) OVER (PARTITION BY user_id, date_trunc('week', day), activity) AS weight
    FROM records
),
weeks AS (
    SELECT user_id, week_start, count(*) FILTER (kind = 'event') AS n_events,
           count(*) FILTER (kind = 'completion') AS n_completions,
           sum(seconds)::BIGINT AS tracked_seconds,
           count(DISTINCT day) FILTER (kind <> 'event') AS active_days,
           first(activity ORDER BY weight DESC, activity) AS top_activity
    FROM weighed
    GROUP BY ALL
)
SELECT w.*, w.tracked_seconds - earlier.tracked_seconds AS seconds_change
FROM weeks w
LEFT JOIN weeks earlier ON earlier.user_id = w.user_id AND earlier.week_start = w.week_start - 7
