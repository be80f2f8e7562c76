-- uses: dedupe_events, resolve_locations
SELECT dedupe_events.*, location_id, timezone(tz, timezone('UTC', start_utc)) AS reading
FROM dedupe_events JOIN resolve_locations USING (user_id)
