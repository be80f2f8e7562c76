-- uses: spans, day_bounds
SELECT user_id, local_date, activity, sum(seconds)::BIGINT AS seconds
FROM spans JOIN day_bounds USING (user_id)
WHERE d0 <= ts_utc AND ts_utc < d1
GROUP BY user_id, local_date, activity
