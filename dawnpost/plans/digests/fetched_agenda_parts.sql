-- uses: scan_calendars as calendars, fetched_events as calendar_events
-- uses: fetched_forecasts as forecasts, fetched_tasks as tasks
-- uses: refresh_projects as projects, refresh_task_labels as task_labels, agenda_parts
SELECT * FROM agenda_parts
