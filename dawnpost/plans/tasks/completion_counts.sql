-- uses: local_completions
SELECT user_id, local_date, count(*) AS n_completed FROM local_completions GROUP BY ALL
