-- uses: tasks_with_projects, day_bounds, run_time
WITH overdue AS (
    SELECT *, local_date - due_date AS age
    FROM tasks_with_projects JOIN day_bounds USING (user_id)
    WHERE due_date < local_date
)
SELECT user_id, project_id, project_name, count(*) FILTER (age <= 7) AS n_week,
       count(*) FILTER (age BETWEEN 8 AND 30) AS n_month, count(*) FILTER (age > 30) AS n_older,
       max(age) AS max_age_days, first(task_id ORDER BY age DESC, task_id) AS oldest_task_id,
       (SELECT max(completed_utc) FROM completions c, run_time
        WHERE c.user_id = overdue.user_id AND c.project_id = overdue.project_id
          AND completed_utc < as_of) AS last_completed_utc
FROM overdue
GROUP BY user_id, project_id, project_name
