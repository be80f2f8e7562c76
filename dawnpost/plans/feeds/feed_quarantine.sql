-- uses: judged_snapshots
SELECT snapshot_id, feed, user_id, location_id, fetched_at, reason
FROM judged_snapshots
WHERE reason IS NOT NULL
