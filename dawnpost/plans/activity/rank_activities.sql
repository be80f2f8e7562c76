-- uses: activity_totals
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seconds DESC, activity) AS pos
FROM activity_totals
