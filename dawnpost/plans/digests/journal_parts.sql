-- Everything in a journal but the markup around its parts.
-- uses: render_sections, report_headings
WITH sections AS (
    SELECT user_id, map_from_entries(list((section, html))) AS part FROM render_sections GROUP BY ALL
)
SELECT user_id, local_date AS report_date, journal_subject AS subject, email AS sender,
       email AS recipient, 'htmlFailed' AS text, part['day_events'] AS day_events,
       part['completed_tasks'] AS completed_tasks, part['time_spent'] AS time_spent
FROM report_headings JOIN users USING (user_id) JOIN sections USING (user_id)
