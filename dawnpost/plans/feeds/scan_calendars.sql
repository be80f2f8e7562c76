-- uses: fetched_records
SELECT user_id, id AS calendar_id, record ->> 'summary' AS calendar_name, list_pos
FROM fetched_records
WHERE feed = 'calendars' AND is_newest
