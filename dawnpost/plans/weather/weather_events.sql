-- uses: todays_forecasts
WITH entries (user_id, kind, start_utc, summary) AS (
    SELECT user_id, 'sunrise', sunrise_utc, '🌅' FROM todays_forecasts
    UNION ALL
    SELECT user_id, 'sunset', sunset_utc, '🌇' FROM todays_forecasts
    UNION ALL
    SELECT user_id, 'low', temp_low_utc, '🌡️⬇️ of ' || low || '°F.' FROM todays_forecasts
    UNION ALL
    SELECT user_id, 'high', temp_high_utc, '🌡️⬆️ of ' || high || '°F.' FROM todays_forecasts
    UNION ALL
    SELECT user_id, 'precip', precip_utc,
           try_cast(trunc(precip_probability * 100) AS BIGINT) || '% chance of ' || precip_type || '.'
    FROM todays_forecasts
)
SELECT * FROM entries WHERE start_utc IS NOT NULL AND summary IS NOT NULL
