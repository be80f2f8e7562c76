-- uses: daily_tracked_time
SELECT d.user_id, d.local_date, d.tracked_seconds, count(b.local_date) AS n_baseline,
       CASE WHEN n_baseline >= 7 THEN avg(b.tracked_seconds) END AS baseline_mean,
       CASE WHEN n_baseline >= 7 THEN stddev_samp(b.tracked_seconds) END AS baseline_sd,
       coalesce(baseline_sd > 0 AND abs(d.tracked_seconds - baseline_mean) > 3 * baseline_sd, false)
           AS is_unusual
FROM daily_tracked_time d
LEFT JOIN daily_tracked_time b ON b.user_id = d.user_id AND d.local_date - b.local_date BETWEEN 1 AND 14
GROUP BY d.user_id, d.local_date, d.tracked_seconds
