-- uses: sectioned_tasks
SELECT user_id, task_id, project_id, content, due_date FROM sectioned_tasks WHERE section = 'tomorrow'
