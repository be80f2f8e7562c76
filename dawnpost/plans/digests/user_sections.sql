-- Every user's eight sections, with what each says when it has no line.
-- uses: day_bounds
WITH sections (section, when_empty) AS (
    VALUES ('today_events', 'No Events'), ('work_tasks', 'No Tasks for Work Today'),
           ('tomorrow_events', 'No Events'), ('tomorrow_tasks', 'No Tasks Tomorrow'),
           ('other_tasks', 'No Tasks elsewhere Today'), ('day_events', 'No Events'),
           ('completed_tasks', 'No Tasks Completed Today'),
           ('time_spent', '<table class="table table-striped"></table>')
)
SELECT user_id, section, when_empty FROM day_bounds, sections
