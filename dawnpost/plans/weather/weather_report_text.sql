-- uses: todays_forecasts
SELECT user_id,
       concat(week_summary, chr(10), 'Today(', strftime(forecast_date, '%a'), '), ', summary,
              ' High of ', high, ' at ', strftime(timezone(tz, timezone('UTC', temp_high_utc)), '%H:%M'),
              ', low of ', low, ' at ', strftime(timezone(tz, timezone('UTC', temp_low_utc)), '%H:%M'),
              '.', chr(10),
              array_to_string(list_transform(alert_lines, lambda line: line || chr(10)), '')) AS report
FROM todays_forecasts
