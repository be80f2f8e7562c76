-- uses: usable_snapshots, iana_zones
WITH listed AS MATERIALIZED (
    SELECT *, unnest(body -> '$.daily.data[*]') AS day,
           generate_subscripts(body -> '$.daily.data[*]', 1) - 1 AS lead_days
    FROM usable_snapshots
    WHERE feed = 'forecast' AND tz IN (SELECT tz FROM iana_zones)
)
SELECT location_id, tz, fetched_at, age, body, day, lead_days,
       timezone(tz, to_timestamp(try_cast(day ->> 'time' AS BIGINT)))::DATE AS forecast_date
FROM listed
WHERE forecast_date IS NOT NULL
