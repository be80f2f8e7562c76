-- uses: scan_completions
SELECT DISTINCT *, 'stored' AS origin FROM completions
UNION ALL
SELECT *, 'feed' FROM scan_completions ANTI JOIN completions USING (user_id, completion_id)
