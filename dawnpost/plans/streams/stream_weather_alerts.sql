-- uses: usable_snapshots, resolve_locations
WITH alerts AS (
    SELECT location_id, fetched_at, unnest(body ->> '$.alerts[*].description') AS description
    FROM usable_snapshots
    WHERE feed = 'forecast'
)
SELECT user_id, description, location_id, min(fetched_at) AS first_seen_utc
FROM alerts JOIN resolve_locations USING (location_id)
WHERE description IS NOT NULL
GROUP BY ALL
