-- uses: local_completions
SELECT user_id, local_date, content, project_name, min(completed_utc) AS completed_utc,
       first(completion_id ORDER BY completed_utc, completion_id) AS completion_id, count(*) AS n_ticks
FROM local_completions LEFT JOIN projects USING (user_id, project_id)
GROUP BY user_id, local_date, content, project_name
