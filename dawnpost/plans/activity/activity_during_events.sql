-- uses: spans, dedupe_events
WITH slots AS (
    SELECT user_id, start_utc, count(*) AS n_events FROM dedupe_events WHERE NOT all_day GROUP BY ALL
),
parts AS (
    SELECT user_id, start_utc, activity,
           sum((epoch_us(least(end_utc, start_utc + INTERVAL 1 HOUR))
                - epoch_us(greatest(ts_utc, start_utc))) // 1000000) AS overlap
    FROM slots JOIN spans USING (user_id)
    WHERE ts_utc < start_utc + INTERVAL 1 HOUR AND end_utc > start_utc
    GROUP BY ALL
    HAVING overlap > 0
)
SELECT user_id, start_utc, n_events, coalesce(sum(overlap), 0)::BIGINT AS tracked_seconds,
       first(activity ORDER BY overlap DESC, activity) AS top_activity
FROM slots LEFT JOIN parts USING (user_id, start_utc)
GROUP BY ALL
