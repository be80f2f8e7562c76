-- uses: day_bounds
SELECT DISTINCT user_id, completion_id, project_id, content, completed_utc
FROM completions JOIN day_bounds USING (user_id)
WHERE d0 <= completed_utc AND completed_utc < d1
