-- uses: scan_calendars as calendars, fetched_events as calendar_events
-- uses: scan_completions as completions, refresh_projects as projects
-- uses: reported_minutes as activity_minutes, journal_parts
SELECT * FROM journal_parts
