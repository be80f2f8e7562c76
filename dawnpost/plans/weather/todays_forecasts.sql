-- uses: latest_forecasts, day_bounds
SELECT user_id, tz, latest_forecasts.*,
       try_cast(trunc(temp_low) AS BIGINT) AS low, try_cast(trunc(temp_high) AS BIGINT) AS high,
       coalesce(list_filter(alerts, lambda alert: alert IS NOT NULL), ['No Alerts']) AS alert_lines
FROM day_bounds JOIN latest_forecasts USING (location_id)
WHERE forecast_date = local_date
