-- uses: day_bounds, local_completions
WITH planned AS (
    SELECT DISTINCT user_id, task_id FROM tasks JOIN day_bounds USING (user_id)
    WHERE due_date <= local_date
),
ticked AS (FROM local_completions SEMI JOIN day_bounds USING (user_id, local_date)),
counted (user_id, kind) AS (
    SELECT user_id, 'planned' FROM planned
    UNION ALL
    SELECT user_id, 'done' FROM planned SEMI JOIN ticked USING (user_id, task_id)
    UNION ALL
    SELECT user_id, 'unplanned' FROM ticked ANTI JOIN planned USING (user_id, task_id)
)
SELECT user_id, count(*) FILTER (kind = 'planned') AS n_planned,
       count(*) FILTER (kind = 'done') AS n_done,
       count(*) FILTER (kind = 'unplanned') AS n_unplanned,
       n_done / nullif(n_planned, 0) AS done_share
FROM day_bounds LEFT JOIN counted USING (user_id)
GROUP BY user_id
