SELECT DISTINCT user_id, project_id, task_id, content, task_order, due_date, project_name, project_order
FROM tasks LEFT JOIN projects USING (user_id, project_id)
