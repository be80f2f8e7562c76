-- uses: judged_snapshots
WITH marked AS (
    SELECT *, coalesce(max(age) FILTER (reason IS NULL) OVER (
               PARTITION BY feed, user_id, location_id, calendar_id, report_date), 0) AS good_age
    FROM judged_snapshots
)
SELECT max_by(snapshot_id, age) AS last_snapshot_id,
       feed, user_id, location_id, calendar_id, report_date,
       max(snapshot_id) FILTER (age = good_age) AS good_snapshot_id,
       max(fetched_at) FILTER (age = good_age) AS good_fetched_at,
       max(payload) FILTER (age = good_age) AS payload,
       count(*) FILTER (age > good_age) AS n_failures,
       min(fetched_at) FILTER (age > good_age) AS failing_since
FROM marked
GROUP BY feed, user_id, location_id, calendar_id, report_date
