-- The fetched forecasts in the shape of the stored ones.
-- uses: fetched_forecast_days
SELECT location_id, forecast_date, fetched_at, body ->> '$.daily.summary' AS week_summary,
       day ->> 'summary' AS summary, day ->> 'icon' AS icon,
       epoch_ms(1000 * try_cast(day ->> 'sunriseTime' AS BIGINT)) AS sunrise_utc,
       epoch_ms(1000 * try_cast(day ->> 'sunsetTime' AS BIGINT)) AS sunset_utc,
       try_cast(day ->> 'temperatureLow' AS DOUBLE) AS temp_low,
       epoch_ms(1000 * try_cast(day ->> 'temperatureLowTime' AS BIGINT)) AS temp_low_utc,
       try_cast(day ->> 'temperatureHigh' AS DOUBLE) AS temp_high,
       epoch_ms(1000 * try_cast(day ->> 'temperatureHighTime' AS BIGINT)) AS temp_high_utc,
       try_cast(day ->> 'precipProbability' AS DOUBLE) AS precip_probability,
       day ->> 'precipType' AS precip_type,
       epoch_ms(1000 * try_cast(day ->> 'precipIntensityMaxTime' AS BIGINT)) AS precip_utc,
       try_cast(day ->> 'moonPhase' AS DOUBLE) AS moon_phase,
       CASE WHEN json_type(body, '$.alerts') = 'ARRAY' THEN list_filter(
           body ->> '$.alerts[*].description', lambda alert: alert IS NOT NULL) END AS alerts
FROM fetched_forecast_days
WHERE lead_days = 0
QUALIFY age = max(age) OVER (PARTITION BY location_id, forecast_date)
