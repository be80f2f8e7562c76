-- uses: scan_activity_report, local_spans, resolve_locations
WITH reported AS (
    SELECT user_id, report_date, activity, sum(seconds)::BIGINT AS reported_seconds
    FROM scan_activity_report WHERE activity IS NOT NULL AND seconds IS NOT NULL GROUP BY ALL
),
logged AS (
    SELECT user_id, local_date AS report_date, activity, sum(seconds)::BIGINT AS logged_seconds
    FROM local_spans GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(reported_seconds, 0) - coalesce(logged_seconds, 0) AS difference
    FROM reported FULL JOIN logged USING (user_id, report_date, activity)
)
SELECT *
FROM compared
SEMI JOIN scan_activity_report USING (user_id, report_date)
SEMI JOIN resolve_locations USING (user_id)
WHERE difference <> 0
