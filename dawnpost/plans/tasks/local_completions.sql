-- uses: resolve_locations
SELECT DISTINCT completions.*, tz, timezone(tz, timezone('UTC', completed_utc))::DATE AS local_date
FROM completions JOIN resolve_locations USING (user_id)
WHERE completed_utc IS NOT NULL
