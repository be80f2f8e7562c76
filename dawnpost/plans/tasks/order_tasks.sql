-- uses: tasks_with_projects
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY project_order NULLS LAST, task_order NULLS LAST, task_id) AS pos,
       task_id, content, project_name
FROM tasks_with_projects
