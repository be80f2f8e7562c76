-- uses: fetched_records
SELECT age, is_newest, user_id, number AS project_id, record ->> 'name' AS project_name,
       try_cast(record ->> 'order' AS BIGINT) AS project_order,
       try_cast(record ->> 'indent' AS BIGINT) AS project_indent,
       try_cast(record ->> 'comment_count' AS BIGINT) AS project_comment_count
FROM fetched_records
WHERE feed = 'projects'
