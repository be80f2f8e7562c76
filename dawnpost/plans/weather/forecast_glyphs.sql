-- uses: latest_forecasts
SELECT location_id, forecast_date,
       CASE icon WHEN 'clear-day' THEN '☀️' WHEN 'clear-night' THEN '🌕' WHEN 'rain' THEN '☔'
                 WHEN 'sleet' THEN '☔' WHEN 'snow' THEN '❄️' WHEN 'wind' THEN '💨'
                 WHEN 'fog' THEN '🌫️' WHEN 'cloudy' THEN '☁️'
                 WHEN 'partly-cloudy-day' THEN '⛅' WHEN 'partly-cloudy-night' THEN '⛅' END AS glyph,
       CASE WHEN moon_phase * 8 BETWEEN -0.5 AND 8.5
            THEN round_even(moon_phase * 8, 0)::BIGINT END AS moon_bucket,
       ['🌑', '🌒', '🌓', '🌔', '🌕', '🌖', '🌗', '🌘', '🌑'][moon_bucket + 1] AS moon
FROM latest_forecasts
