-- uses: scan_task_labels, usable_snapshots
SELECT *, 'feed' AS origin FROM scan_task_labels
UNION ALL
SELECT *, 'stored' FROM task_labels
WHERE user_id NOT IN (SELECT user_id FROM usable_snapshots WHERE feed = 'labels')
