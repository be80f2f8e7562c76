-- uses: sectioned_tasks
SELECT user_id, section,
       row_number() OVER (PARTITION BY user_id, section
                          ORDER BY project_order NULLS LAST, task_order NULLS LAST, task_id) AS pos,
       task_id, content, project_name
FROM sectioned_tasks LEFT JOIN projects USING (user_id, project_id)
