-- uses: fetched_tasks
SELECT * EXCLUDE (label_ids),
       CASE WHEN label_ids IS NOT NULL THEN coalesce(array_to_string(label_ids, ','), '') END
           AS label_list
FROM fetched_tasks
