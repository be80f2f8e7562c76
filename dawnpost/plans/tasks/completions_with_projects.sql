SELECT DISTINCT user_id, completion_id, project_id, content, completed_utc, project_name
FROM completions LEFT JOIN projects USING (user_id, project_id)
