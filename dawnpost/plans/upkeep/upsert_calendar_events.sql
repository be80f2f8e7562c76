-- uses: scan_calendar_events
WITH stored AS (
    SELECT DISTINCT user_id, calendar_id, event_id, summary, start.date, start.date_time, calendar_tz
    FROM calendar_events
),
differing AS (FROM scan_calendar_events EXCEPT FROM stored)
SELECT *, 'unchanged' AS outcome FROM (FROM scan_calendar_events INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM differing SEMI JOIN stored USING (user_id, calendar_id, event_id)
UNION ALL
SELECT *, 'inserted' FROM differing ANTI JOIN stored USING (user_id, calendar_id, event_id)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN scan_calendar_events USING (user_id, calendar_id, event_id)
