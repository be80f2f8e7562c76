-- uses: resolve_locations, run_time
SELECT user_id, location_id, lat, lon, tz,
       timezone(tz, timezone('UTC', as_of))::DATE AS local_date,
       timezone('UTC', timezone(tz, local_date::TIMESTAMP)) AS d0,
       timezone('UTC', timezone(tz, (local_date + 1)::TIMESTAMP)) AS d1,
       timezone('UTC', timezone(tz, (local_date + 2)::TIMESTAMP)) AS d2
FROM resolve_locations, run_time
