-- uses: select_calendars
SELECT DISTINCT user_id, calendar_id, event_id, summary, start.date AS start_date,
       start.date_time AS start_date_time, calendar_tz, source_pos
FROM calendar_events JOIN select_calendars USING (user_id, calendar_id)
