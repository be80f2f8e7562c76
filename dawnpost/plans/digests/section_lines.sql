-- Every line of every section, as HTML.
-- uses: agenda_timeline, due_task_lists, journal_events, completed_today, activity_minutes
WITH lines (user_id, section, pos, cells) AS (
    SELECT user_id, section || '_events', pos, [time_label, summary] FROM agenda_timeline
    UNION ALL
    SELECT user_id, section || '_tasks', pos, [content, project_name] FROM due_task_lists
    UNION ALL
    SELECT user_id, 'day_events', pos, [time_label, summary] FROM journal_events
    UNION ALL
    SELECT user_id, 'completed_tasks', pos, [content, project_name] FROM completed_today
    UNION ALL
    SELECT user_id, 'time_spent', pos, [activity, printf('%.1f', minutes)] FROM activity_minutes
)
SELECT user_id, section, pos,
       '<tr><td>' || array_to_string(list_transform(cells, lambda cell:
           replace(replace(replace(coalesce(cell, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')),
           '</td><td>') || '</td></tr>' AS line
FROM lines
