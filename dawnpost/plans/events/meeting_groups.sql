-- uses: shared_meetings
WITH RECURSIVE reached (user_id, origin) AS (
    SELECT user_id, user_id FROM shared_meetings GROUP BY user_id HAVING user_id < min(partner_id)
    UNION
    SELECT partner_id, origin FROM reached JOIN shared_meetings USING (user_id)
),
grouped AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id),
linked AS (SELECT user_id, count(*) AS n_partners FROM shared_meetings GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_partners
FROM grouped JOIN linked USING (user_id)
