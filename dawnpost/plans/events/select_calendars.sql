SELECT user_id, calendar_name,
       first(calendar_id ORDER BY list_pos, calendar_id) AS calendar_id,
       min(source_pos) AS source_pos
FROM subscriptions JOIN calendars USING (user_id, calendar_name)
GROUP BY user_id, calendar_name
