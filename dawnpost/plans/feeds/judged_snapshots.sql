-- Every snapshot once. `age` rises from the oldest to the newest; `reason` is null if it is usable.
SELECT *, row_number() OVER (ORDER BY fetched_at, snapshot_id) AS age,
       CASE WHEN NOT ok THEN 'fetch_failed'
            WHEN feed NOT IN ('forecast', 'calendars', 'events', 'projects', 'labels', 'tasks',
                              'completions', 'activity') THEN 'unknown_feed'
            WHEN (feed = 'forecast' AND location_id IS NULL) OR (feed <> 'forecast' AND user_id IS NULL)
              OR (feed = 'events' AND calendar_id IS NULL)
              OR (feed = 'activity' AND report_date IS NULL) THEN 'missing_key'
            WHEN payload IS NULL THEN 'no_payload'
            WHEN NOT json_valid(payload) THEN 'malformed_json'
            WHEN json_type(payload) <> if(feed IN ('projects', 'labels', 'tasks'), 'ARRAY', 'OBJECT')
                THEN 'wrong_shape' END AS reason
FROM (SELECT DISTINCT * FROM feed_snapshots)
