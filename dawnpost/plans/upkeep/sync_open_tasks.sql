-- uses: scan_tasks, usable_snapshots
WITH stored AS (
    SELECT DISTINCT * EXCLUDE (label_ids),
           CASE WHEN label_ids IS NOT NULL THEN coalesce(array_to_string(label_ids, ','), '') END
               AS label_list
    FROM tasks
)
SELECT fetched.*,
       CASE WHEN stored.task_id IS NULL THEN 'added'
            WHEN to_json(fetched) = to_json(stored) THEN 'unchanged' ELSE 'changed' END AS outcome,
       fetched.due_date - stored.due_date AS days_moved
FROM scan_tasks fetched
LEFT JOIN stored ON stored.user_id = fetched.user_id AND stored.task_id = fetched.task_id
UNION ALL
SELECT *, if(user_id IN (SELECT user_id FROM usable_snapshots WHERE feed = 'tasks'), 'closed', 'kept'),
       NULL
FROM stored ANTI JOIN scan_tasks USING (user_id, task_id)
