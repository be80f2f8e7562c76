-- uses: scan_calendars as calendars, select_calendars, day_bounds, judged_snapshots, run_time
WITH requests (feed, user_id, location_id, calendar_id, n_users) AS (
    SELECT 'forecast', NULL, location_id, NULL, count(*) FROM day_bounds GROUP BY location_id
    UNION ALL
    SELECT unnest(['calendars', 'projects', 'labels', 'tasks']), user_id, NULL, NULL, 1 FROM day_bounds
    UNION ALL
    SELECT 'events', user_id, NULL, calendar_id, 1 FROM select_calendars JOIN day_bounds USING (user_id)
),
judged AS (
    SELECT r.feed, r.user_id, r.location_id, r.calendar_id,
           CASE WHEN count(age) = 0 THEN 'never_fetched'
                WHEN count(age) = count(s.reason) THEN 'never_usable'
                WHEN max(age) > max(age) FILTER (s.reason IS NULL) THEN 'last_fetch_failed'
                WHEN max(fetched_at) <= (FROM run_time) - INTERVAL 24 HOUR THEN 'stale' END AS reason,
           max(fetched_at) FILTER (s.reason IS NULL) AS good_fetched_at, n_users
    FROM requests r LEFT JOIN judged_snapshots s
      ON s.feed = r.feed
     AND if(s.feed = 'forecast', s.location_id, s.user_id) = coalesce(r.location_id, r.user_id)
     AND if(s.feed = 'events', s.calendar_id, '') = coalesce(r.calendar_id, '')
    GROUP BY r.feed, r.user_id, r.location_id, r.calendar_id, n_users
)
FROM judged WHERE reason IS NOT NULL
