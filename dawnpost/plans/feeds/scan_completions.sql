-- uses: fetched_records, time_patterns
SELECT user_id, number AS completion_id, try_cast(record ->> 'task_id' AS BIGINT) AS task_id,
       try_cast(record ->> 'project_id' AS BIGINT) AS project_id, record ->> 'content' AS content,
       CASE WHEN regexp_full_match(record ->> 'completed_date', time_pattern)
            THEN timezone('UTC', try_cast(
                regexp_replace(record ->> 'completed_date', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ))
       END AS completed_utc,
       min(fetched_at) OVER listings AS received_utc
FROM fetched_records, time_patterns
WHERE feed = 'completions'
WINDOW listings AS (PARTITION BY user_id, number)
QUALIFY age = max(age) OVER listings
