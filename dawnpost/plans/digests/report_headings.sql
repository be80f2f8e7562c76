-- uses: day_bounds
SELECT user_id, local_date, strftime(local_date, 'Today, %m.%d.%a:') AS today_heading,
       strftime(local_date + 1, 'Tomorrow,%m.%d.%a:') AS tomorrow_heading,
       concat(name, strftime(local_date, '''s Daily Agenda for %a %b-%d')) AS agenda_subject,
       concat(name, strftime(local_date, '''s Daily Journal Items for %a %b-%d')) AS journal_subject
FROM day_bounds JOIN users USING (user_id)
