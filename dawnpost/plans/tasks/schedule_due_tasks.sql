-- uses: due_task_lists, dedupe_events, day_bounds, run_time
WITH slots AS (
    SELECT user_id, ahead, local_date + ahead + TIME '09:00' + to_minutes(30 * n) AS reading,
           timezone('UTC', timezone(tz, reading)) AS slot_utc
    FROM day_bounds, (VALUES (0), (1)) AS both_days(ahead), range(16) AS half_hours(n)
),
free AS (
    SELECT slots.*, row_number() OVER (PARTITION BY user_id ORDER BY slot_utc) AS turn
    FROM slots, run_time
    WHERE slot_utc >= as_of AND NOT EXISTS (
        FROM dedupe_events AS e
        WHERE e.user_id = slots.user_id AND NOT all_day
          AND start_utc < slot_utc + INTERVAL 30 MINUTE AND slot_utc < start_utc + INTERVAL 1 HOUR)
),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, section = 'tomorrow'
                                 ORDER BY section = 'other', pos) AS turn
    FROM due_task_lists
),
due_now AS (
    SELECT user_id, task_id, slot_utc, reading
    FROM queued JOIN free USING (user_id, turn) WHERE section <> 'tomorrow'
),
left_tomorrow AS (
    SELECT * REPLACE (row_number() OVER (PARTITION BY user_id ORDER BY slot_utc) AS turn)
    FROM free ANTI JOIN due_now USING (user_id, slot_utc) WHERE ahead = 1
),
placed AS (
    FROM due_now
    UNION ALL
    SELECT user_id, task_id, slot_utc, reading
    FROM queued JOIN left_tomorrow USING (user_id, turn) WHERE section = 'tomorrow'
)
SELECT user_id, task_id, section, content, project_name, slot_utc,
       reading::DATE AS slot_date, strftime(reading, '%I:%M %p') AS time_label
FROM due_task_lists LEFT JOIN placed USING (user_id, task_id)
