-- uses: fetched_forecast_days, latest_forecasts
WITH pairs AS (
    SELECT tz, lead_days, try_cast(day ->> 'temperatureHigh' AS DOUBLE) - temp_high AS error
    FROM fetched_forecast_days JOIN latest_forecasts USING (location_id, forecast_date)
)
SELECT tz, lead_days, count(*) AS n_pairs, avg(abs(error)) AS mean_abs_error,
       sqrt(avg(error * error)) AS rms_error, max(abs(error)) AS max_abs_error
FROM pairs
WHERE isfinite(error)
GROUP BY ALL
