-- uses: local_spans
WITH cut AS (
    SELECT *, date_trunc('second', ts_utc) AS begins, begins + to_seconds(seconds) AS ends,
           timezone(tz, timezone('UTC', begins)) AS reading
    FROM local_spans
),
pieces AS (
    SELECT *, unnest(range(begins - (reading - date_trunc('hour', reading)), ends, INTERVAL 1 HOUR))
                  AS hour_start_utc
    FROM cut
)
SELECT user_id, hour_start_utc, activity,
       timezone(tz, timezone('UTC', hour_start_utc))::DATE AS local_date,
       hour(timezone(tz, timezone('UTC', hour_start_utc))) AS local_hour,
       sum(epoch(least(ends, hour_start_utc + INTERVAL 1 HOUR) - greatest(begins, hour_start_utc)))
           ::BIGINT AS seconds
FROM pieces
GROUP BY user_id, tz, hour_start_utc, activity
