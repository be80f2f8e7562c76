-- The rows of today's time report that a journal shows.
-- uses: scan_activity_report, day_bounds
SELECT user_id, pos, activity, seconds, minutes
FROM scan_activity_report JOIN day_bounds USING (user_id)
WHERE report_date = local_date AND seconds > 6
