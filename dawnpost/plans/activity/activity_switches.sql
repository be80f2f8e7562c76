-- uses: spans
WITH neighbours AS (
    SELECT user_id, activity AS from_activity, lead(activity) OVER in_order AS to_activity,
           lead(ts_utc) OVER in_order <= end_utc + INTERVAL 300 SECOND AS follows
    FROM spans
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_utc, activity, seconds)
)
SELECT from_activity, to_activity, count(*) AS n_switches, count(DISTINCT user_id) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_activity) AS share
FROM neighbours
WHERE follows AND from_activity <> to_activity
GROUP BY from_activity, to_activity
