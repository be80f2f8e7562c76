-- The fetched tasks in the shape of the stored ones.
-- uses: fetched_records, time_patterns
SELECT user_id, number AS task_id, try_cast(record ->> 'project_id' AS BIGINT) AS project_id,
       record ->> 'content' AS content, try_cast(record ->> 'order' AS BIGINT) AS task_order,
       CASE WHEN regexp_full_match(record ->> 'due_date', date_pattern)
            THEN try_cast(record ->> 'due_date' AS DATE) END AS due_date,
       try_cast(record -> 'label_ids' AS BIGINT[]) AS label_ids
FROM fetched_records, time_patterns
WHERE feed = 'tasks' AND is_newest
