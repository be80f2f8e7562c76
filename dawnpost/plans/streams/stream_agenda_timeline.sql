-- uses: scan_calendars as calendars, fetched_events as calendar_events
-- uses: fetched_forecasts as forecasts, agenda_timeline
SELECT * FROM agenda_timeline
