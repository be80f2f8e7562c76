-- uses: iana_zones, normalize_starts
WITH findings (user_id, problem) AS (
    SELECT user_id, 'unknown_location' FROM users ANTI JOIN locations USING (user_id, location)
    UNION ALL
    SELECT user_id, 'invalid_zone' FROM locations ANTI JOIN iana_zones USING (tz)
    UNION ALL
    SELECT user_id, 'unknown_calendar_name'
    FROM subscriptions ANTI JOIN calendars USING (user_id, calendar_name)
    UNION ALL
    SELECT user_id, 'unlisted_calendar'
    FROM normalize_starts ANTI JOIN calendars USING (user_id, calendar_id)
    UNION ALL
    SELECT user_id, 'unreadable_start' FROM normalize_starts WHERE start_utc IS NULL
    UNION ALL
    SELECT user_id, 'task_without_project'
    FROM (SELECT DISTINCT * FROM tasks) ANTI JOIN projects USING (user_id, project_id)
    UNION ALL
    SELECT user_id, 'completion_without_project'
    FROM (SELECT DISTINCT * FROM completions) ANTI JOIN projects USING (user_id, project_id)
    UNION ALL
    SELECT user_id, 'unknown_label'
    FROM (SELECT user_id, task_id, unnest(label_ids) AS label_id FROM tasks)
    ANTI JOIN task_labels USING (user_id, label_id)
    WHERE label_id IS NOT NULL
    GROUP BY user_id, task_id
    UNION ALL
    SELECT user_id, 'untimed_completion'
    FROM (SELECT DISTINCT * FROM completions) WHERE completed_utc IS NULL
    UNION ALL
    SELECT user_id, 'invalid_activity'
    FROM (SELECT DISTINCT * FROM activity_log) WHERE activity IS NULL OR coalesce(seconds, 0) <= 0
)
SELECT user_id, problem, count(*) AS n_rows FROM findings GROUP BY ALL
