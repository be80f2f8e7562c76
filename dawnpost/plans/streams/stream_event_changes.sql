-- uses: fetched_records, iana_zones, time_patterns
WITH listings AS (
    SELECT user_id, calendar_id, id AS event_id, age, record ->> 'summary' AS summary,
           record ->> '$.start.date' AS day, record ->> '$.start.dateTime' AS moment,
           coalesce(
               CASE WHEN regexp_full_match(day, date_pattern)
                    THEN timezone('UTC', timezone(tz, try_cast(day AS TIMESTAMP))) END,
               CASE WHEN regexp_full_match(moment, time_pattern)
                    THEN timezone('UTC', try_cast(
                        regexp_replace(moment, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)) END) AS start_utc
    FROM fetched_records LEFT JOIN iana_zones ON page_tz = tz, time_patterns
    WHERE feed = 'events'
)
SELECT user_id, calendar_id, event_id,
       first(start_utc ORDER BY age) AS old_start_utc, last(start_utc ORDER BY age) AS new_start_utc,
       first(summary ORDER BY age) AS old_summary, last(summary ORDER BY age) AS new_summary,
       old_start_utc IS DISTINCT FROM new_start_utc AS moved,
       old_summary IS DISTINCT FROM new_summary AS renamed
FROM listings
GROUP BY user_id, calendar_id, event_id
HAVING moved OR renamed
