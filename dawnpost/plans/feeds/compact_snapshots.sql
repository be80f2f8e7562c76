-- uses: judged_snapshots, fetched_forecast_days, fetched_records
WITH forecast_days AS (
    SELECT max(age) FROM fetched_forecast_days WHERE lead_days = 0 GROUP BY location_id, forecast_date
),
completion_pages AS (
    SELECT unnest([min(age), max(age)]) FROM fetched_records WHERE feed = 'completions'
    GROUP BY user_id, id
)
SELECT snapshot_id, feed, fetched_at, payload,
       CASE WHEN age = max(age) FILTER (reason IS NULL) OVER source THEN 'latest'
            WHEN age = max(age) OVER source THEN 'last_failure'
            WHEN age IN (FROM forecast_days) THEN 'forecast_day'
            WHEN age IN (FROM completion_pages) THEN 'completion_page'
            ELSE 'archived' END AS outcome
FROM judged_snapshots
WINDOW source AS (PARTITION BY feed, user_id, location_id, calendar_id, report_date)
