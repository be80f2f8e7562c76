-- uses: order_completions, day_bounds
SELECT user_id, pos, completion_id, completed_utc, content, project_name
FROM order_completions JOIN day_bounds USING (user_id, local_date)
