WITH listed AS (
    SELECT user_id FROM users WHERE NOT regexp_full_match(coalesce(email, ''), '[!-?A-~]+@[!-?A-~]+')
),
deserted AS (
    SELECT location_id FROM locations GROUP BY ALL HAVING bool_and(user_id IN (FROM listed))
),
stored (table_name, user_id, location_id) AS (
    SELECT 'users', user_id, NULL FROM users
    UNION ALL SELECT 'locations', user_id, location_id FROM locations
    UNION ALL SELECT 'subscriptions', user_id, NULL FROM subscriptions
    UNION ALL SELECT 'calendars', user_id, NULL FROM calendars
    UNION ALL SELECT 'calendar_events', user_id, NULL FROM calendar_events
    UNION ALL SELECT 'forecasts', NULL, location_id FROM forecasts
    UNION ALL SELECT 'projects', user_id, NULL FROM projects
    UNION ALL SELECT 'task_labels', user_id, NULL FROM task_labels
    UNION ALL SELECT 'tasks', user_id, NULL FROM tasks
    UNION ALL SELECT 'completions', user_id, NULL FROM completions
    UNION ALL SELECT 'activity_log', user_id, NULL FROM activity_log
    UNION ALL SELECT 'feed_snapshots', user_id, location_id FROM feed_snapshots
),
judged AS (
    SELECT table_name, coalesce(user_id, location_id) AS owner_id,
           CASE WHEN user_id IS NOT NULL THEN 'user'
                WHEN location_id IS NOT NULL THEN 'area' ELSE 'nobody' END AS owner_kind,
           CASE owner_kind WHEN 'user' THEN user_id IN (FROM listed)
                           WHEN 'area' THEN location_id IN (FROM deserted) ELSE true END AS goes
    FROM stored
)
SELECT table_name, owner_kind, owner_id,
       count(*) FILTER (goes) AS n_erased, count(*) FILTER (NOT goes) AS n_kept
FROM judged
GROUP BY ALL
