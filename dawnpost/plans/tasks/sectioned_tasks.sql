-- uses: day_bounds
SELECT DISTINCT tasks.*,
       CASE WHEN due_date > local_date THEN 'tomorrow'
            WHEN EXISTS (SELECT 1 FROM task_labels
                         WHERE task_labels.user_id = tasks.user_id AND label_name = 'Work'
                           AND list_contains(label_ids, label_id)) THEN 'work'
            ELSE 'other' END AS section
FROM tasks JOIN day_bounds USING (user_id)
WHERE due_date <= local_date + 1
