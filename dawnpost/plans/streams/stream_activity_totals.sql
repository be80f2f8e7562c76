-- uses: local_spans
SELECT user_id, local_date, activity, sum(seconds)::BIGINT AS seconds, count(*) AS n_spans
FROM local_spans
GROUP BY user_id, local_date, activity
