-- uses: dedupe_completions
SELECT user_id, completion_id, local_date, content, project_name, completed_utc, n_ticks
FROM dedupe_completions
