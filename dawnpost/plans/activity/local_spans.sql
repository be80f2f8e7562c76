-- uses: spans, resolve_locations
SELECT spans.*, tz, timezone(tz, timezone('UTC', ts_utc))::DATE AS local_date
FROM spans JOIN resolve_locations USING (user_id)
