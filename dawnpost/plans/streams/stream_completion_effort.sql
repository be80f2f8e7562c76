-- uses: spans
SELECT user_id, completion_id, completed_utc, count(*) AS n_spans,
       sum(seconds)::BIGINT AS lead_up_seconds
FROM (SELECT DISTINCT * FROM completions) JOIN spans USING (user_id)
WHERE ts_utc BETWEEN completed_utc - INTERVAL 30 MINUTE AND completed_utc
GROUP BY ALL
