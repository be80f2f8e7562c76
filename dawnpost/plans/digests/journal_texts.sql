-- Every line of every journal up to the user's today.
-- uses: local_events, order_completions, local_spans, day_bounds
WITH lines (user_id, report_date, section, pos, text) AS (
    SELECT user_id, reading::DATE, 'day_events',
           row_number() OVER (PARTITION BY user_id, reading::DATE
                              ORDER BY start_utc, summary NULLS LAST), summary
    FROM local_events JOIN day_bounds USING (user_id)
    WHERE start_utc > timezone('UTC', timezone(tz, reading::DATE::TIMESTAMP))
    UNION ALL
    SELECT user_id, local_date, 'completed_tasks', pos, content FROM order_completions
    UNION ALL
    SELECT user_id, local_date, 'time_spent',
           row_number() OVER (PARTITION BY user_id, local_date
                              ORDER BY sum(seconds) DESC, activity), activity
    FROM local_spans
    GROUP BY user_id, local_date, activity HAVING sum(seconds) > 6
)
SELECT lines.* FROM lines JOIN day_bounds USING (user_id) WHERE report_date <= local_date
