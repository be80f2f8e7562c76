-- uses: todays_forecasts, forecast_glyphs
SELECT user_id,
       array_to_string(list_transform(
           [concat('Next 7 days: ', week_summary),
            concat('Today(', dayname(forecast_date), '), ', summary, ' ', glyph)] || alert_lines,
           lambda item: '<li>' || replace(replace(replace(item, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
                        || chr(10) || '</li>'), '') AS html
FROM todays_forecasts JOIN forecast_glyphs USING (location_id, forecast_date)
