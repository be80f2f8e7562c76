WITH attendance AS (
    SELECT DISTINCT event_id, user_id
    FROM calendar_events
    QUALIFY count(DISTINCT calendar_id) OVER (PARTITION BY event_id) >= 2
)
SELECT a.user_id, b.user_id AS partner_id, count(*) AS n_meetings
FROM attendance a JOIN attendance b USING (event_id)
WHERE a.user_id <> b.user_id
GROUP BY ALL
