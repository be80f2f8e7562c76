-- Everything in an agenda but the markup around its parts.
-- uses: render_sections, report_headings, weather_report_html, todays_forecasts, forecast_glyphs
WITH sections AS (
    SELECT user_id, map_from_entries(list((section, html))) AS part FROM render_sections GROUP BY ALL
),
moons AS (
    SELECT user_id, moon FROM todays_forecasts JOIN forecast_glyphs USING (location_id, forecast_date)
)
SELECT user_id, local_date AS report_date, agenda_subject AS subject, email AS sender,
       email AS recipient, 'Daily Agenda' AS text, html AS weather, today_heading,
       part['today_events'] AS today_events, part['work_tasks'] AS work_tasks, moon,
       tomorrow_heading, part['tomorrow_events'] AS tomorrow_events,
       part['tomorrow_tasks'] AS tomorrow_tasks, part['other_tasks'] AS other_tasks
FROM report_headings JOIN users USING (user_id) JOIN sections USING (user_id)
LEFT JOIN weather_report_html USING (user_id) LEFT JOIN moons USING (user_id)
