-- uses: journal_figures, local_completions, local_spans
WITH records (user_id, tz, report_date, received_utc, is_span) AS (
    SELECT user_id, tz, local_date, received_utc, false FROM local_completions
    UNION ALL
    SELECT user_id, tz, local_date, received_utc, true FROM local_spans
),
stale AS (
    SELECT user_id, report_date, count(*) FILTER (NOT is_span) AS late_completions,
           count(*) FILTER (is_span) AS late_spans, max(received_utc) AS last_received_utc
    FROM records
    WHERE received_utc >= timezone('UTC', timezone(tz, (report_date + 1)::TIMESTAMP))
    GROUP BY ALL
)
SELECT stale.*, coalesce(n_events, 0) AS n_events, coalesce(n_completed, 0) AS n_completed,
       coalesce(n_activities, 0) AS n_activities, coalesce(shown_seconds, 0) AS shown_seconds
FROM stale LEFT JOIN journal_figures USING (user_id, report_date)
