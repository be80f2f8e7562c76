-- uses: spans
WITH openers AS (
    SELECT user_id, ts_utc AS start_utc FROM spans
    GROUP BY user_id, ts_utc
    QUALIFY coalesce(ts_utc - INTERVAL 300 SECOND > max(max(end_utc)) OVER (
        PARTITION BY user_id ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
),
parts AS (
    SELECT s.user_id, start_utc, activity, max(end_utc) AS ends, count(*) AS n, sum(seconds) AS total
    FROM spans s ASOF JOIN openers o ON s.user_id = o.user_id AND ts_utc >= start_utc
    GROUP BY ALL
)
SELECT user_id, start_utc, max(ends) AS end_utc, sum(n)::BIGINT AS n_spans,
       sum(total)::BIGINT AS tracked_seconds,
       first(activity ORDER BY total DESC, activity) AS top_activity
FROM parts
GROUP BY ALL
