-- uses: iana_zones, time_patterns
WITH parsed AS (
    SELECT DISTINCT user_id, calendar_id, event_id, tz,
           CASE WHEN regexp_full_match(start.date, date_pattern)
                THEN try_cast(start.date AS DATE) END AS day,
           CASE WHEN regexp_full_match(start.date_time, time_pattern)
                THEN timezone('UTC', try_cast(
                    regexp_replace(start.date_time, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)) END AS moment
    FROM calendar_events LEFT JOIN iana_zones ON calendar_tz = tz, time_patterns
)
SELECT user_id, calendar_id, event_id,
       coalesce(timezone('UTC', timezone(tz, day::TIMESTAMP)), moment) AS start_utc,
       day IS NOT NULL AND tz IS NOT NULL AS all_day,
       coalesce(day + INTERVAL 8 HOUR, moment) AS fixed_start_utc
FROM parsed
