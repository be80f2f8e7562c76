-- uses: day_bounds
SELECT l.user_id, label_id, label_name, count(task_id) AS n_open,
       count(task_id) FILTER (due_date < local_date) AS n_overdue,
       count(task_id) FILTER (due_date = local_date) AS n_today,
       count(task_id) FILTER (due_date = local_date + 1) AS n_tomorrow,
       count(task_id) FILTER (due_date IS NULL) AS n_undated
FROM task_labels l JOIN day_bounds USING (user_id)
LEFT JOIN (SELECT DISTINCT * FROM tasks) t
       ON t.user_id = l.user_id AND list_contains(label_ids, label_id)
GROUP BY ALL
