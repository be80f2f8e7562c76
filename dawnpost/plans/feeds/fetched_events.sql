-- The fetched events in the shape of the stored ones.
-- uses: scan_calendar_events
SELECT user_id, calendar_id, event_id, summary,
       {'date': start_date, 'date_time': start_date_time} AS start, calendar_tz
FROM scan_calendar_events
