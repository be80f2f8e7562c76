-- uses: fetched_records
SELECT user_id, number AS label_id, record ->> 'name' AS label_name
FROM fetched_records
WHERE feed = 'labels' AND is_newest
