-- uses: refresh_projects, refresh_task_labels, upsert_calendar_events, merge_completions
-- uses: sync_open_tasks, scan_calendars, scan_forecasts, usable_snapshots
WITH refreshed_calendars AS (
    FROM scan_calendars
    UNION ALL
    FROM calendars WHERE user_id NOT IN (SELECT user_id FROM usable_snapshots WHERE feed = 'calendars')
),
earlier (table_name, owner_id, id, fields) AS (
    SELECT 'calendars', user_id, calendar_id, json_array(calendar_name, list_pos) FROM calendars
    UNION
    SELECT 'projects', user_id, project_id::VARCHAR,
           json_array(project_name, project_order, project_indent, project_comment_count)
    FROM projects
    UNION
    SELECT 'task_labels', user_id, label_id::VARCHAR, json_array(label_name) FROM task_labels
    UNION
    SELECT 'forecasts', location_id, concat(forecast_date, fetched_at), json_array() FROM forecasts
),
later (table_name, owner_id, id, fields) AS (
    SELECT 'calendars', user_id, calendar_id, json_array(calendar_name, list_pos) FROM refreshed_calendars
    UNION
    SELECT 'projects', user_id, project_id::VARCHAR,
           json_array(project_name, project_order, project_indent, project_comment_count)
    FROM refresh_projects
    UNION
    SELECT 'task_labels', user_id, label_id::VARCHAR, json_array(label_name) FROM refresh_task_labels
    UNION
    SELECT 'forecasts', location_id, concat(forecast_date, fetched_at), json_array() FROM scan_forecasts
    UNION
    FROM earlier WHERE table_name = 'forecasts'
),
records (table_name, owner_id, outcome) AS (
    SELECT table_name, owner_id,
           CASE WHEN earlier.fields IS NULL THEN 'added' WHEN later.fields IS NULL THEN 'closed'
                WHEN earlier.fields <> later.fields THEN 'changed' ELSE 'kept' END
    FROM earlier FULL JOIN later USING (table_name, owner_id, id)
    UNION ALL
    SELECT 'tasks', user_id, outcome FROM sync_open_tasks
    UNION ALL
    SELECT 'calendar_events', user_id, outcome FROM upsert_calendar_events
    UNION ALL
    SELECT 'completions', user_id, if(origin = 'feed', 'added', 'kept') FROM merge_completions
)
SELECT table_name, owner_id, count(*) FILTER (outcome <> 'closed') AS n_rows,
       count(*) FILTER (outcome IN ('added', 'inserted')) AS n_inserted,
       count(*) FILTER (outcome IN ('changed', 'updated')) AS n_updated,
       count(*) FILTER (outcome = 'closed') AS n_deleted
FROM records
GROUP BY ALL
