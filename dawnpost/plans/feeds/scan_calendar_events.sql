-- uses: fetched_records
SELECT user_id, calendar_id, id AS event_id, record ->> 'summary' AS summary,
       record ->> '$.start.date' AS start_date, record ->> '$.start.dateTime' AS start_date_time,
       page_tz AS calendar_tz
FROM fetched_records
WHERE feed = 'events' AND is_newest
