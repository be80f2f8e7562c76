-- uses: judged_snapshots
SELECT *, try_cast(payload AS JSON) AS body,
       age = max(age) OVER (PARTITION BY feed, user_id, location_id, calendar_id, report_date)
           AS is_newest
FROM judged_snapshots
WHERE reason IS NULL
