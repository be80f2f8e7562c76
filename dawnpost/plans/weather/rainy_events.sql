-- uses: local_events, latest_forecasts
SELECT user_id, calendar_id, event_id, start_utc, local_events.summary,
       precip_type, precip_probability, precip_utc
FROM local_events JOIN latest_forecasts USING (location_id)
WHERE NOT all_day AND forecast_date = reading::DATE
  AND precip_probability BETWEEN 0.5 AND 1 AND precip_type IS NOT NULL
  AND precip_utc BETWEEN start_utc - INTERVAL 2 HOUR AND start_utc + INTERVAL 2 HOUR
