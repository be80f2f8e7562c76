-- The table of days from which the effects of the factors are estimated.
-- uses: resolve_locations, latest_forecasts, local_events, completion_counts, daily_tracked_time
WITH days AS (
    SELECT user_id, forecast_date AS local_date, temp_high, precip_probability
    FROM resolve_locations JOIN latest_forecasts USING (location_id)
    WHERE isfinite(temp_high) AND precip_probability BETWEEN 0 AND 1
),
event_counts AS (
    SELECT user_id, reading::DATE AS local_date, count(*) AS n_events FROM local_events GROUP BY ALL
)
SELECT days.*, coalesce(n_events, 0) AS n_events, (isodow(local_date) >= 6)::BIGINT AS weekend,
       coalesce(n_completed, 0) AS n_completed, coalesce(tracked_seconds, 0) AS tracked_seconds
FROM days
LEFT JOIN event_counts USING (user_id, local_date)
LEFT JOIN completion_counts USING (user_id, local_date)
LEFT JOIN daily_tracked_time USING (user_id, local_date)
