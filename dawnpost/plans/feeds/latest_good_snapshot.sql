-- uses: judged_snapshots
SELECT snapshot_id, feed, user_id, location_id, calendar_id, report_date, fetched_at, payload,
       age < max(age) OVER source AS is_fallback
FROM judged_snapshots
WINDOW source AS (PARTITION BY feed, user_id, location_id, calendar_id, report_date)
QUALIFY age = max(age) FILTER (reason IS NULL) OVER source
