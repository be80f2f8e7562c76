-- uses: scan_projects, usable_snapshots
SELECT *, 'feed' AS origin FROM scan_projects
UNION ALL
SELECT *, 'stored' FROM projects
WHERE user_id NOT IN (SELECT user_id FROM usable_snapshots WHERE feed = 'projects')
