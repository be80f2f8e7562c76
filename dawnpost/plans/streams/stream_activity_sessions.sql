-- uses: spans
WITH in_time AS (SELECT * FROM spans WHERE received_utc <= ts_utc + INTERVAL 24 HOUR),
openers AS (
    SELECT user_id, ts_utc AS start_utc FROM in_time
    GROUP BY user_id, ts_utc
    QUALIFY coalesce(ts_utc - INTERVAL 300 SECOND > max(max(end_utc)) OVER (
        PARTITION BY user_id ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT s.user_id, start_utc, max(end_utc) AS end_utc, count(*) AS n_spans,
       sum(seconds)::BIGINT AS tracked_seconds
FROM in_time s ASOF JOIN openers o ON s.user_id = o.user_id AND ts_utc >= start_utc
GROUP BY s.user_id, start_utc
