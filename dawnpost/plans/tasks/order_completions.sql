-- uses: dedupe_completions
SELECT * EXCLUDE (n_ticks),
       row_number() OVER (PARTITION BY user_id, local_date ORDER BY completed_utc, completion_id) AS pos
FROM dedupe_completions
